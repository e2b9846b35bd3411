"""Even windows: every token once, little padding, and differencing that balances."""

import os
import random
import zlib
from array import array

import pytest
from tokenizers import Tokenizer

from meterflow.llm import windows
from meterflow.llm.windows import deal, fill_windows, pack_windows


def padding(total, capacity):
    return 0 if total & (total - 1) == 0 else capacity - total


@pytest.mark.parametrize("seed", range(40))
def test_every_token_lies_in_one_window(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([1, 5, rng.randint(1, 60), rng.randint(1, 3000)]) for _ in range(rng.randint(0, 60))]
    capacity = rng.choice([1, 2, 16, 128, 1024])
    seen = [bytearray(n) for n in lengths]
    for window in fill_windows(lengths, capacity):
        total = sum(length for _, _, length in window)
        assert 0 < total <= capacity and padding(total, capacity) == 0
        for item, start, length in window:
            assert length > 0 and not any(seen[item][start : start + length])
            seen[item][start : start + length] = b"\1" * length
    assert all(map(all, seen))


def test_differencing_gives_near_equal_groups():
    rng = random.Random(5)
    lengths = [rng.randint(1, 900) for _ in range(1000)]
    groups = deal(lengths, 150)
    totals = [sum(lengths[i] for i in group) for group in groups]
    assert sorted(i for group in groups for i in group) == list(range(1000))
    assert len(groups) == 150 and max(totals) - min(totals) < 0.05 * sum(lengths) / 150
    # The textbook case: 8 - 7 and 6 - 5 leave 4, 1 and 1, and then 2.
    assert sorted(map(sorted, deal([8, 7, 6, 5, 4], 2))) == [[0, 2], [1, 3, 4]]


def test_windows_hold_the_tokenizers_ids(spark, monkeypatch):
    monkeypatch.setattr(windows, "TOKENS_AT_ONCE", 3000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(9)
    # Made-up texts: null, empty, blank, very long, and repeated rows.
    texts = [None, "", "  \n", "word " * 9000, "x" * 5000] + [
        " ".join(f"w{rng.randrange(500)}" for _ in range(rng.randrange(400))) for _ in range(40)
    ]
    rows = [(i, t, "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    found = pack_windows(docs, path, 256, end_id=0, with_ids=True).collect()
    plain = Tokenizer.from_file(path)
    by_doc, by_window = {}, {}
    for row in found:
        by_doc.setdefault(row["doc_id"], []).append(row)
        by_window.setdefault(row["sequence_id"], []).append(row)
    assert set(by_doc) == set(range(len(texts)))
    for doc_id, text in enumerate(texts):
        pieces = sorted(by_doc[doc_id], key=lambda r: r["start"])
        ids = array("I", [*plain.encode(text or "", add_special_tokens=False).ids, 0]).tobytes()
        assert b"".join(bytes(p["ids"]) for p in pieces) == ids
        for piece in pieces:
            part = ids[4 * piece["start"] : 4 * (piece["start"] + piece["length"])]
            assert (piece["ids_crc32"], piece["doc_tokens"]) == (zlib.crc32(part), len(ids) // 4)
    for window in by_window.values():
        window.sort(key=lambda r: r["offset"])
        ends = [0]
        for row in window:
            assert row["offset"] == ends[-1]
            ends.append(row["offset"] + row["length"])
        assert ends[-1] <= 256 and padding(ends[-1], 256) == 0
    assert pack_windows(docs.where("false"), path).count() == 0
    same = docs.where("doc_id = 3").unionAll(docs.where("doc_id = 3"))
    assert pack_windows(same, path).groupBy().sum("length").first()[0] == 2 * len(plain.encode(texts[3]).ids) + 2

"""Corpus operators against brute force, exact round trips and small made-up tables."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm import embeddings, language, mixing, packing, pages, quality, rules, tokenfile
from meterflow.llm import toxicity
from meterflow.llm.components import connected_components
from meterflow.llm.similarity import drop_similar, similar_groups
from meterflow.llm.texts import word_count
from meterflow.llm.tokens import Encoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZERS = [("byte_bpe_50k.json", 0), ("word_bpe_49k.json", 1)]

# Made-up texts: null, empty, blank, short, odd white space, repeated rows and near copies.
rng = random.Random(7)
LONG = [f"w{rng.randrange(400)}" for _ in range(300)]
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "One",
    "one",
    "a  b  c\x1c d \n\n e",
    "Line of words here\nLine of words here\nother",
    "### $$$ 100% <b>",
    " ".join(LONG),
    " ".join(LONG),
    " ".join([*LONG[:150], "changed", *LONG[151:]]),
    " ".join(LONG[:150]),
    " ".join(LONG[:9] * 4),
]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark, texts, start=1):
    rows = [(start + i, t, f"s{i % 3}" if i % 4 else None, "note") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1)))


def smallest_reachable(nodes, links):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_match_search(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (40, 60), (60, 50), (7, 7), (90, 91)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    nodes = {n for link in links for n in link}
    assert {r.node: r.component for r in found.collect()} == smallest_reachable(nodes, links)


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_rule_measures_match_brute_force(spark):
    found = rules.apply_rules(table(spark, ODD_TEXTS), into="q").select("doc_id", "q.*").collect()
    for row in found:
        text = ODD_TEXTS[row.doc_id - 1] or ""
        words = WORD.findall(text)
        starts = range(len(words) - 7)
        windows = collections.Counter(tuple(words[i : i + 8]) for i in starts)
        covered = {i + k for i in starts if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(covered)
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.base_failed and row.kept)


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_similar_groups_match_brute_force(spark, words, percent):
    draw = random.Random(words)
    texts = list(ODD_TEXTS)
    for _ in range(25):
        base = [f"v{draw.randrange(200)}" for _ in range(draw.choice([4, 9, 12, 20, 33, 60, 120]))]
        for _ in range(4):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = f"n{draw.randrange(99)}"
            texts.append(" ".join(copy))
    sets = {i + 1: shingles(t, words) for i, t in enumerate(texts)}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    docs = table(spark, texts)
    found = {r.doc_id: r for r in similar_groups(docs, words, percent).collect()}
    expected = smallest_reachable(sets, links)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    kept = drop_similar(docs, words, percent)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in sets if expected[i] == i}


# Made-up rows: landed twice, without ids, and with one id for several texts.
def test_one_row_of_each_group_stays(spark):
    first, near = " ".join(LONG), " ".join([*LONG[:150], "changed", *LONG[151:]])
    rows = [(2, near), (1, first), (1, first), (None, first), (3, ""), (3, ""), (4, None), (4, None)]
    rows += [(None, "no id here"), (None, "no id here"), (None, ""), (5, "one text"), (5, "another"), (5, near)]
    docs = spark.createDataFrame([(*row, i) for i, row in enumerate(rows)], "doc_id long, text string, position int")
    kept = drop_similar(docs, 3, 80)
    assert kept.columns == docs.columns
    found = collections.Counter((r.doc_id, r.text) for r in kept.collect())
    expected = [(1, first), (3, ""), (4, None), (None, "no id here"), (None, ""), (5, "one text"), (5, "another")]
    assert found == collections.Counter(expected)


@pytest.mark.parametrize("percent", [20, 60])
def test_small_sets_link_to_much_larger_ones(spark, percent):
    sizes = [9, 25, 100, 400]
    texts = []
    for size in sizes:
        words = [f"s{size}w{i}" for i in range(100 * size // percent)]
        texts += [" ".join(words), " ".join(words[:size])]
    found = {r.doc_id: r.component_id for r in similar_groups(table(spark, texts), 1, percent).collect()}
    assert found == {i: i - (i + 1) % 2 for i in range(1, len(texts) + 1)}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    from meterflow.llm import similarity

    monkeypatch.setattr(similarity, "TASK_SHINGLES", 3000)
    copies = [" ".join([*LONG[:i], f"edit{i}", *LONG[i + 1 :]]) for i in range(40)]
    found = similar_groups(table(spark, copies), 3, 90).collect()
    assert {r.component_id for r in found} == {1}


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(3)
    rows = []
    for group in range(20):
        base = draw.normal(size=16)
        for _ in range(5):
            near = base + draw.normal(size=16) * draw.choice([0.0, 0.05, 0.3])
            rows.append((len(rows), [float(np.float32(x)) for x in near], group % 3))
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16, []]
    rows += [(len(rows) + i, v, 0) for i, v in enumerate(odd)] + [(200, rows[0][1], None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    links = []
    for i, a, la in rows[:100]:
        for j, b, lb in rows[:100]:
            cosine = np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
            if i < j and la == lb and cosine >= 0.98:
                links.append((i, j))
    counts = collections.Counter(n for link in links for n in link)
    expected = smallest_reachable([r[0] for r in rows], links)
    found = embeddings.link_vectors(frame).collect()
    assert {r.vec_id: r.component_id for r in found} == expected
    assert {r.vec_id: r.n_links for r in found} == {r[0]: counts[r[0]] for r in rows}


@pytest.mark.parametrize("budget", [0, 1, 37, 500, 70_001, 10**7])
def test_budget_is_met_by_lengths(budget):
    lengths = np.array([3, 7, 50, 999])
    counts = np.array([40, 30, 200, 90])
    taken = mixing.fit_budget(lengths, counts, budget)
    assert ((taken >= 0) & (taken <= counts)).all()
    total = int((lengths * counts).sum())
    assert abs(min(budget, total) - int((taken * lengths).sum())) <= 2


def test_small_budgets_get_the_nearest_sum():
    assert mixing.fit_budget(np.array([100]), np.array([1]), 90).tolist() == [1]
    assert mixing.fit_budget(np.array([100]), np.array([1]), 40).tolist() == [0]
    draw = random.Random(8)
    for _ in range(60):
        lengths = np.array(sorted(draw.sample(range(1, 60), 4)))
        counts = np.array([draw.randrange(1, 3) for _ in lengths])
        sums = {0}
        for length, count in zip(lengths.tolist(), counts.tolist(), strict=True):
            sums = {s + k * length for s in sums for k in range(count + 1)}
        budget = draw.randrange(1, max(sums))
        # A share of every length is taken first; with fewer than one each, the search is exact.
        if all(int(c) * budget < max(sums) for c in counts):
            taken = int((mixing.fit_budget(lengths, counts, budget) * lengths).sum())
            assert abs(taken - budget) == min(abs(s - budget) for s in sums)


def test_mix_comes_to_its_targets(spark):
    draw = random.Random(1)
    texts = [" ".join(["w"] * draw.randrange(40)) for _ in range(400)] + [None, ""]
    docs = table(spark, texts)
    size = word_count(F.col("text"))
    rows = mixing.mixed_sizes(docs, size).collect()
    by_source = collections.defaultdict(lambda: [0.0, 0, 0])
    for r in rows:
        source = by_source[(r.source_size, r.target)]
        source[0] = r.target
        source[1] += r["size"] * r.copies
        assert 0 <= r.copies <= 3
    assert len(rows) == len(texts)
    assert all(abs(target - taken) <= 1 for target, taken, _ in by_source.values())
    mixed = mixing.mix(docs, size)
    assert mixed.columns == docs.columns
    copies = collections.Counter(r.doc_id for r in mixed.collect())
    assert copies == collections.Counter({r.doc_id: r.copies for r in rows if r.copies})


@pytest.mark.parametrize(("name", "end"), TOKENIZERS)
def test_encoder_equals_the_tokenizer(name, end):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer(name))
    whole.encode_special_tokens = True
    draw = random.Random(5)
    letters = "aB9 é\n\t   \x1c\x85!'s<|endoftext|>漢"
    texts = [t or "" for t in ODD_TEXTS]
    texts += ["".join(draw.choice(letters) for _ in range(60)) for _ in range(300)]
    for text, found in zip(texts, Encoder(tokenizer(name)).encode(texts), strict=True):
        ids = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(found, "<u4").tolist() == ids


def test_packing_places_every_token_once(spark):
    texts = [*ODD_TEXTS, *(" ".join(LONG[: 7 * i]) for i in range(40))]
    docs = table(spark, texts).repartition(5)
    capacity = 256
    rows = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), capacity, 0, True).collect()
    encoded = Encoder(tokenizer("byte_bpe_50k.json")).encode(texts)
    for doc_id, body in enumerate(encoded, start=1):
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert b"".join(r.ids for r in pieces) == body + bytes(4)
        assert all(r.length == capacity for r in pieces[1:])
        assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in pieces)
    by_sequence = collections.defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]]
        assert ends[-1] <= capacity
    assert len(by_sequence) <= 1.1 * sum(r.length for r in rows) / capacity + 1


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000, dtype=np.uint64).astype("<u4")
    packed = tokenfile.pack_bits(ids, bits)
    assert len(packed) == -(-1000 * bits // 8)
    assert (tokenfile.unpack_bits(packed, bits, 123, 456) == ids[123:579]).all()


def test_token_files_round_trip(spark, scratch):
    docs = table(spark, ODD_TEXTS).repartition(3)
    path = tokenizer("word_bpe_49k.json")
    tokenfile.write_tokens(docs, f"{scratch}/tokens", path, end_id=1)
    rows = sorted(tokenfile.read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r.doc_id)
    start = 0
    for row, body in zip(rows, Encoder(path).encode(ODD_TEXTS), strict=True):
        assert (row.start, bytes(row.ids)) == (start, body + (1).to_bytes(4, "little"))
        start += len(row.ids) // 4


# Made-up ratings: texts with more "fine" words have better grades.
def test_quality_orders_grades(spark):
    draw = random.Random(2)
    texts, grades = [], []
    for i in range(240):
        grade = i % 4
        texts.append(" ".join(draw.choice(["fine"] * (1 + 3 * grade) + ["junk$$$"] * (10 - 3 * grade)) for _ in range(80)))
        grades.append((i + 1, grade))
    docs = table(spark, texts)
    ratings = spark.createDataFrame(grades, "doc_id long, grade int")
    model = quality.fit_quality(docs, ratings.where("doc_id <= 160"))
    judged = docs.where("doc_id > 160").select("doc_id", model.judge(F.col("text")).alias("q"))
    off = [abs(r.q.expected - (r.doc_id - 1) % 4) for r in judged.collect()]
    assert np.mean(off) < 0.6
    assert (np.diff(model.cuts) >= 0).all()


# Made-up sentences: "awful" marks the toxic ones, which name one group more often.
def test_toxicity_does_not_blame_a_named_group(spark):
    draw = random.Random(4)
    texts, labels = [], []
    for i in range(300):
        toxic = i % 2
        group = "immigrants" if draw.random() < (0.9 if toxic else 0.3) else "neighbours"
        fill = " ".join(draw.choice(["we", "met", "some", "at", "home", "today"]) for _ in range(8))
        texts.append(f"{fill} {group} {'awful' if toxic and draw.random() < 0.9 else 'kind'}.")
        labels.append((i + 1, toxic))
    docs = table(spark, texts)
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    probe = table(spark, ["we met immigrants today", "we met people today", "awful people", None, ""])
    scores = {}
    for penalty in (0.0, 5.0):
        model = toxicity.fit_toxicity(docs, marks, penalty=penalty)
        rows = probe.select("doc_id", model.score(F.col("text")).alias("s")).collect()
        scores[penalty] = [r.s for r in sorted(rows, key=lambda r: r.doc_id)]
    fair, plain = scores[5.0], scores[0.0]
    assert abs(fair[0] - fair[1]) < 0.5 * abs(plain[0] - plain[1])
    assert fair[2] > 0.5
    assert fair[3] == fair[4]


# Made-up text without spaces: only characters after the first 64 tell the kinds apart.
def test_words_count_whole_and_columns_may_clash(spark):
    draw = random.Random(6)
    start = "あいうえおかきくけこ" * 8
    texts, marks = [], []
    for i in range(200):
        end = "".join(draw.choice("毒悪" if i % 2 else "花空") for _ in range(60))
        texts.append(start + end)
        marks.append((i + 1, i % 2, i % 2))
    docs = table(spark, texts).selectExpr("*", "9 AS grade", "9 AS toxic", "9 AS lang", "9 AS label", "9 AS open")
    labels = spark.createDataFrame(marks, "doc_id long, toxic int, grade int")
    toxic = toxicity.fit_toxicity(docs, labels).score(F.col("text"))
    judged = quality.fit_quality(docs, labels.select("doc_id", "grade")).judge(F.col("text"))["tail"]
    rows = docs.select((F.col("doc_id") % 2 == 0).alias("odd"), toxic.alias("t"), judged.alias("q")).collect()
    assert all((row.q >= 0.5) == row.odd for row in rows)
    # The threshold lets one harmless text in a thousand, here one, score just over a half.
    assert sum((row.t >= 0.5) != row.odd for row in rows) <= 1
    langs = labels.selectExpr("doc_id", "string(toxic) AS lang")
    assert language.fit_language(docs, langs).languages == ("0", "1")
    items = docs.selectExpr("doc_id", "9 AS open", "length(text) AS length", "9 AS offset")
    packed = packing.pack(items, 1000)
    assert set(packed.columns) == {"doc_id", "open", "length", "sequence_id", "offset"}
    assert packed.where("open = 9").count() == 200


def test_classifiers_without_labels_keep_everything(spark):
    docs = table(spark, ODD_TEXTS)
    none = spark.createDataFrame([], "doc_id long, toxic int, grade int, lang string")
    toxic = toxicity.fit_toxicity(docs, none).score(F.col("text"))
    tail = quality.fit_quality(docs, none).judge(F.col("text"))["tail"]
    lang = language.fit_language(docs, none).identify(F.col("text"))["lang"]
    for row in docs.select(toxic.alias("toxic"), tail.alias("tail"), lang.alias("lang")).collect():
        assert row.toxic < 1e-6
        assert row.tail > 1 - 1e-6
        assert row.lang == "und"


def test_languages_are_told_apart(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.fit_language(docs.where("doc_id % 2 = 0"), docs)
    rows = docs.where("doc_id % 2 = 1").select("lang", model.identify(F.col("text")).alias("f")).collect()
    assert np.mean([r.lang == r.f.lang for r in rows]) > 0.95
    odd = table(spark, [None, "", "123 !!"]).select(model.identify(F.col("text"))["lang"].alias("l"))
    assert {r.l for r in odd.collect()} == {"und"}


# Made-up texts without spaces, alike in their first 70 characters.
def test_languages_without_spaces_are_told_apart(spark):
    draw = random.Random(6)
    letters = {"ja": "のにはをたがでてとし", "th": "กขคงจชซญดต"}
    langs = ["ja", "th"] * 20
    texts = ["7" * 70 + "".join(draw.choices(letters[lang], k=200)) for lang in langs]
    docs = table(spark, texts)
    labels = spark.createDataFrame(list(enumerate(langs, start=1)), "doc_id long, lang string")
    model = language.fit_language(docs, labels.where("doc_id <= 20"))
    rows = docs.where("doc_id > 20").select("doc_id", model.identify(F.col("text"))["lang"].alias("l"))
    assert {r.doc_id: r.l for r in rows.collect()} == dict(enumerate(langs[20:], start=21))


def test_long_words_give_every_gram_once(monkeypatch):
    words = ["a", "wörter", "", "漢字かな" * 50, "b" * 99, "end"]
    whole = [np.concatenate(parts) for parts in zip(*language.word_grams(words), strict=True)]
    assert len(whole[0]) == sum(max(len(w) + 3 - size, 0) for w in words for size in (1, 2, 3, 4))
    monkeypatch.setattr(language, "GRAM_CHARS", 7)
    sliced = [np.concatenate(parts) for parts in zip(*language.word_grams(words), strict=True)]
    assert sorted(zip(*whole, strict=True)) == sorted(zip(*sliced, strict=True))

    scores = np.random.default_rng(1).normal(size=(language.GRAM_BUCKETS, 2))
    rows = language.WordRows(scores)
    for texts in (words[:4], words[2:], words):
        rows.learn([collections.Counter(texts)])
        expected = sum(scores[b].sum(axis=0) for b, _ in language.word_grams(texts))
        assert np.allclose(rows.score(collections.Counter(texts)), expected)
    rows.learn([collections.Counter(["a"])])
    assert set(rows.place) == {"a", "wörter", "", "end"}


# A made-up page with everything that is not main text around and inside the article.
PAGE = """<html><head><title>No</title></head><body><nav><a href="/x">Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Title &amp; more</h1>
<p>First <b>bo</b>ld   text, with a comma.<p>Second paragraph is here, and it ends.</p>
<div class="ad">Buy now</div><script>var p = "</p>";</script>
<p>Third one, a bit longer than the others were.</p></article>
<div class="comments"><p>Nice read</p></div><footer>&copy; 2020</footer></body></html>"""


def test_page_text(spark, sf001):
    taught = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "html")
    more = spark.createDataFrame([(10_000 + i, PAGE) for i in range(30)], taught.schema)
    model = pages.fit_pages(taught.unionByName(more))
    rows = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p")], "i int, html string")
    found = {r.i: r.t for r in rows.select("i", model.extract(F.col("html")).alias("t")).collect()}
    assert found[1] == (
        "Title & more First bold text, with a comma. Second paragraph is here, and it ends. "
        "Third one, a bit longer than the others were."
    )
    assert found[2] == found[3] == found[4] == ""


def test_empty_tables(spark):
    docs = table(spark, ODD_TEXTS).limit(0)
    path = tokenizer("byte_bpe_50k.json")
    assert similar_groups(docs, 3, 90).count() == 0
    assert mixing.mix(docs, word_count(F.col("text"))).count() == 0
    assert packing.pack_documents(docs, path).count() == 0
    assert rules.apply_rules(docs).count() == 0

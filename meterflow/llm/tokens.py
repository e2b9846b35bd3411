"""Fast exact tokenisation of whole texts with a tokenizers file."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterflow.llm.texts import SLICE_CHARS, slices

#: White space as Unicode defines it.  Both supported pre-tokenisers always
#: split between a character outside this class and one inside it, so pieces
#: cut there can be encoded one by one.
_SPACE = "\\t-\\r " + "".join(
    map(chr, (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

#: How plain byte-level BPE splits a text.
_BYTE_LEVEL = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Runs of white space from here on are too deep for the merger's pattern matching.
_WIDE_GAP = re.compile(r"\s{500}")

#: Marks the end of a word; no text that is merged with it holds this character.
WORD_END = "\x01"

#: Texts of about this many characters share the encoding of their words.
GROUP_CHARS = 1 << 24
#: Words handed to the tokenizer in one call.
WORDS_AT_ONCE = 10_000


def _ranks(parts: dict, end: str) -> dict[bytes, int] | None:
    """Ids by byte sequence, if texts are only split and merged, with ids in order of the merges.

    Only then do ranks say all that the file does.  ``end`` is what the model adds to
    the last character of a word, if anything; in the result ``WORD_END`` stands for it.
    """
    model = parts["model"]
    if (
        model.get("type", "BPE") != "BPE"
        or any(model.get(name) for name in ("dropout", "continuing_subword_prefix", "ignore_merges"))
        or (model.get("end_of_word_suffix") or "") != end
        or not all(token["special"] for token in parts["added_tokens"])
    ):
        return None
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merged = [model["vocab"][a + b] for a, b in merges]
    first = 512 if end else 256
    if merged != list(range(first, first + len(merges))):
        return None
    # Printable Latin-1 characters stand for their own byte, those from U+0100 on for the others.
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"] for token in parts["added_tokens"]}
    found = {}
    for token, number in model["vocab"].items():
        if token not in special:
            ends = bool(end) and token.endswith(end)
            core = token.removesuffix(end) if ends else token
            found[bytes(map(byte.__getitem__, core)) + (WORD_END.encode() if ends else b"")] = number
    return found


def byte_ranks(path: str) -> dict[bytes, int] | None:
    """Ids by byte sequence, if a tokenizers file is plain byte-level BPE."""
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    split = parts["pre_tokenizer"] or {}
    plain = (split.get("type"), split.get("add_prefix_space")) == ("ByteLevel", False)
    if parts["normalizer"] or not plain or not split.get("use_regex", True):
        return None
    return _ranks(parts, "")


def word_ranks(path: str) -> tuple[dict[bytes, int], str] | None:
    """Ids by byte sequence and the splitting pattern, if a file is BPE over lower-case words."""
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    steps = [n["type"] for n in (parts["normalizer"] or {}).get("normalizers", [])]
    splits = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
    if steps != ["NFC", "Replace", "Lowercase"] or [p["type"] for p in splits] != ["Split", "ByteLevel"]:
        return None
    split, level = splits
    keeps_matches = (split["behavior"], split["invert"]) == ("Removed", True)
    if not keeps_matches or level["add_prefix_space"] or level["use_regex"]:
        return None
    ranks = _ranks(parts, "</w>")
    return ranks and (ranks, split["pattern"]["Regex"])


class WordMerger:
    """Encodes words of Latin letters, digits and signs in bulk, for files that ``word_ranks`` reads.

    For these characters, normalising a word only lowers its case.  Each part that the
    file's pattern finds gets a mark for its end, which merges like any other byte.
    """

    #: Words that hold anything else are left to the tokenizers library.
    OTHERS = "[^!-~\u00a1-\u024f]"

    def __init__(self, path: str, ranks: dict[bytes, int], pattern: str) -> None:
        import regex
        from tiktoken import Encoding

        self.split = regex.compile(pattern)
        self.gap = ranks[b" "]
        marked = f"[^{WORD_END} ]+{WORD_END}| "
        self.merger = Encoding(path, pat_str=marked, mergeable_ranks=ranks, special_tokens={})

    def ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        text = self.split.sub(f"\\g<0>{WORD_END}", " ".join([*words, ""]).lower())
        found = np.array(self.merger.encode_ordinary(text), dtype="<u4")
        gaps = np.flatnonzero(found == self.gap)
        return np.delete(found, gaps), np.diff(gaps, prepend=-1) - 1


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes.

    Plain byte-level BPE runs whole texts through tiktoken with the file's own
    vocabulary, which gives the same ids in a fraction of the time.

    For other files, most words of a corpus repeat, so many texts are cut into words
    (each with the white space before it, where that counts) and every different
    word is encoded once.  Nothing is kept from one group of texts to the next.
    Special tokens written out in a text are ordinary text.
    """

    def __init__(self, path: str) -> None:
        # A task has one core; threads of its own would compete with other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        alone, spaced = (self._each([text])[0] for text in ("a", " \t\na \v\f\r"))
        self.drops_space = np.array_equal(alone, spaced)
        found = word_ranks(path)
        self.words = WordMerger(path, *found) if found else None
        self.merger = None
        ranks = byte_ranks(path)
        if ranks:
            from tiktoken import Encoding

            self.merger = Encoding(path, pat_str=_BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text."""
        if self.merger is None:
            yield from self._by_words(texts)
            return
        for text in texts:
            if _WIDE_GAP.search(text or ""):
                yield from self._by_words([text])
            else:
                parts = map(self.merger.encode_ordinary, slices(text or ""))
                yield b"".join(array("I", ids).tobytes() for ids in parts)

    def _by_words(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text; short texts share their words, long ones go slice by slice."""
        held: list[str] = []
        size = 0
        for text in texts:
            if len(text or "") > SLICE_CHARS:
                yield from self._look_up(held)
                held, size = [], 0
                yield b"".join(part for piece in slices(text) for part in self._look_up([piece]))
                continue
            held.append(text or "")
            size += len(text or "")
            if size > GROUP_CHARS:
                yield from self._look_up(held)
                held, size = [], 0
        yield from self._look_up(held)

    def _ids(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and where in them each word's start and how many it has."""
        latin = np.zeros(len(words), dtype=bool)
        if self.words:
            other = pc.match_substring_regex(words, WordMerger.OTHERS)
            latin = ~other.to_numpy(zero_copy_only=False)
        counts, ids = np.zeros(len(words), dtype=np.int64), []
        order = np.r_[np.flatnonzero(latin), np.flatnonzero(~latin)]
        for places, encode in ((order[: latin.sum()], self.words and self.words.ids), (order[latin.sum() :], self._each)):
            for start in range(0, len(places), WORDS_AT_ONCE):
                part = places[start : start + WORDS_AT_ONCE]
                found, counts[part] = encode(words.take(pa.array(part)).to_pylist())
                ids.append(found)
        starts = np.zeros(len(words), dtype=np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate([np.zeros(0, dtype="<u4"), *ids]), starts, counts

    def _each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], dtype="<u4"), np.array([len(ids) for ids in found])

    def _look_up(self, texts: list[str]) -> Iterator[bytes]:
        if self.drops_space:
            words = pc.ascii_split_whitespace(pa.array(texts, type=pa.string()))
        else:
            words = pa.array([_PIECE.findall(t) for t in texts], type=pa.list_(pa.string()))
        coded = words.flatten().dictionary_encode()
        ids, starts, counts = self._ids(coded.dictionary)
        word = coded.indices.to_numpy()
        ends = np.cumsum(words.value_lengths().to_numpy())
        for start, end in zip([0, *ends[:-1]], ends, strict=False):
            own = word[start:end]
            length = counts[own]
            shift = starts[own] - (np.cumsum(length) - length)
            yield ids[np.repeat(shift, length) + np.arange(length.sum())].tobytes()


@lru_cache(maxsize=2)
def shared_encoder(path: str) -> Encoder:
    """One encoder for each process, so that its file is read once."""
    return Encoder(path)


def vocabulary_size(path: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).get_vocab_size(with_added_tokens=True)

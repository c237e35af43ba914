"""Byte-level BPE: counting, encoding and decoding of whole texts.

A vocabulary file of the `tokenizers` library (model BPE, byte-level
pre-tokenizer) is parsed once on the driver and broadcast; its size does not
depend on the data. Texts are split into pre-tokens, and each pre-token is
merged on its own, so a worker remembers the result for the words it has met.

* `encode_documents` merges with a priority queue of merge ranks over a doubly
  linked list of symbols; an entry whose pair has changed since it was queued
  is stale and skipped.
* `decode` concatenates the vocabulary strings of the ids.
* `count_tokens` needs no ids: vocabulary strings that encode alone as one
  token are found beforehand and counted directly, and only the other
  pre-tokens are merged.

Special strings inside a text (such as an end-of-text mark) become their
special token, as the library does by default. NULL texts count as empty.
"""

from __future__ import annotations

import gc
import json
import struct
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Strings in each of the two generations that a worker remembers; bounds its memory, not the result.
REMEMBERED_STRINGS = 400_000
#: Longer strings are rare, and remembering them would cost memory.
REMEMBERED_LENGTH = 64


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Token strings, merge ranks and special tokens of one vocabulary file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model, characters = parsed["model"], _byte_characters()
        if model["type"] != "BPE" or (parsed.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("a byte-level BPE vocabulary is needed")
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        self.strings: dict[int, bytes] = {
            i: bytes(characters[c] for c in token) for token, i in ids.items() if token not in self.special
        } | {i: text.encode() for text, i in self.special.items()}
        #: The strings one after another by id, and where each begins.
        in_order = [self.strings.get(i, b"") for i in range(max(self.strings) + 1)]
        self.joined = np.frombuffer(b"".join(in_order), np.uint8)
        self.begins = np.cumsum([0, *map(len, in_order)])
        self.byte_ids = [0] * 256
        for character, byte in characters.items():
            self.byte_ids[byte] = ids[character]
        #: Rank of a pair of ids, packed into one integer, and the id that each rank makes.
        self.ranks: dict[int, int] = {}
        self.made: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[ids[left] << 32 | ids[right]] = rank
            self.made.append(ids[left + right])

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one pre-token."""
        rank_of, made = self.ranks.get, self.made
        ids = [*map(self.byte_ids.__getitem__, piece)]
        n = len(ids)
        if n < 2:
            return ids
        # Queue entries are rank * n + position: the lowest rank first, then the leftmost pair.
        queue = []
        left = ids[0]
        for i in range(1, n):
            right = ids[i]
            if (rank := rank_of(left << 32 | right)) is not None:
                queue.append(rank * n + i - 1)
            left = right
        heapify(queue)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        while queue:
            entry = heappop(queue)
            rank, i = entry // n, entry % n
            right = after[i]
            if right == n or rank_of(ids[i] << 32 | ids[right]) != rank:
                continue  # stale: one of the two symbols has been merged since
            merged = ids[i] = made[rank]
            ids[right] = -1
            following = after[i] = after[right]
            if following < n:
                before[following] = i
                if (rank := rank_of(merged << 32 | ids[following])) is not None:
                    heappush(queue, rank * n + i)
            previous = before[i]
            if previous >= 0 and (rank := rank_of(ids[previous] << 32 | merged)) is not None:
                heappush(queue, rank * n + previous)
        return [i for i in ids if i >= 0]

    def whole_tokens(self) -> dict[str, int]:
        """Vocabulary strings that, as a pre-token of their own, encode as exactly one token, and its id."""
        found = {}
        for i, string in self.strings.items():
            try:
                text = string.decode()
            except UnicodeDecodeError:
                continue  # part of a character is never a pre-token
            if text not in self.special and self.merge(string) == [i]:
                found[text] = i
        return found

    def decode(self, ids) -> str:
        """The text of a sequence of ids, special tokens included."""
        ids = np.asarray(ids, np.int64)
        begins = self.begins[ids]
        lengths = self.begins[ids + 1] - begins
        ends = np.cumsum(lengths)
        at = np.repeat(begins - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self.joined[at].tobytes().decode("utf-8", "replace")

    def parts(self, text: str) -> list[str]:
        """`text` cut at special strings, which stay as parts of their own."""
        if not any(s in text for s in self.special):
            return [text]
        longest_first = sorted(self.special, key=len, reverse=True)
        return regex.split("(" + "|".join(map(regex.escape, longest_first)) + ")", text)


class _Remembered(dict):
    """What `compute` gives for a string, remembered for strings met lately.

    When it is full, its strings become the older generation; those met again
    come back, and the others go when it is full once more.
    """

    def __init__(self, compute):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, key: str):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_STRINGS:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class _Texts:
    """Adds up what is known of each pre-token of a text.

    Between two characters that aren't white space, a space always starts a
    pre-token. So a text is cut at spaces first, and the total of each stretch
    is remembered. A text with other white space beside a space is split as a whole.
    """

    def __init__(self, vocabulary: Vocabulary, whole_tokens: dict[str, int]):
        self.vocabulary = vocabulary
        self.whole = {word: self.of_ids([i]) for word, i in whole_tokens.items()}
        self.stretches = _Remembered(self._stretch)

    def _words_of(self, text: str):
        whole, merge = self.whole.get, self.vocabulary.merge
        found = []
        for word in PRE_TOKENS.findall(text):
            known = whole(word)
            found.append(self.of_ids(merge(word.encode())) if known is None else known)
        return self.total(found)

    def _stretch(self, stretch: str):
        if not stretch or stretch[0].isspace() or stretch[-1].isspace():
            return self.split_as_a_whole
        return self._words_of(" " + stretch)

    def _part(self, text: str):
        first, *others = text.split(" ")
        if others and first and not first[-1].isspace():
            found = [*map(self.stretches.__getitem__, others)]
            if self.split_as_a_whole not in found:
                return self.total([self._words_of(first), *found])
        return self._words_of(text)

    def of(self, text: str):
        special = self.vocabulary.special
        parts = self.vocabulary.parts(text)
        return self.total([self.of_ids([special[p]]) if p in special else self._part(p) for p in parts])


class Encoder(_Texts):
    """Encodes texts to ids packed as little-endian unsigned 32-bit integers."""

    split_as_a_whole = b"?"  # its length is no multiple of four, so no ids look like it

    def of_ids(self, ids: list[int]) -> bytes:
        return pack(ids)

    def total(self, parts: list[bytes]) -> bytes:
        return b"".join(parts)


class Counter(_Texts):
    """Counts tokens: pre-tokens that are whole tokens count one each, others are merged."""

    split_as_a_whole = -1

    def of_ids(self, ids: list[int]) -> int:
        return len(ids)

    def total(self, parts: list[int]) -> int:
        return sum(parts)


def pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack(packed: bytes) -> array:
    ids = array("I", packed)
    if ids.itemsize != 4:
        raise RuntimeError("unsigned integers of 4 bytes are needed")
    return ids


#: The encoder or counter of the task that a worker runs, by its broadcast vocabulary.
_workers: dict[object, object] = {}


def _of_worker(key, make):
    if key not in _workers:
        _let_go()
        _workers[key] = make()
    return _workers[key]


def _let_go() -> None:
    """Free the strings that this worker remembers. Spark keeps workers for later tasks, which need the memory."""
    if _workers:
        _workers.clear()
        gc.collect()  # an encoder refers to itself


def _with_column(docs: DataFrame, fields: list[T.StructField], compute, source: str = "text") -> DataFrame:
    """`docs` with columns that `compute` gives for each batch of values of `source`, replacing any of those names."""
    names = [f.name for f in fields]
    kept = docs.drop(*names)
    schema = T.StructType([*kept.schema.fields, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):  # keeps few results in memory at once
                part = batch.slice(start, 1000)
                computed = compute(part.column(source).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, *computed], [*part.schema.names, *names])
        _let_go()

    return kept.mapInArrow(run, schema)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids`, the ids of the whole `text` packed as little-endian unsigned
    32-bit integers, the layout that training jobs map into memory."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, vocabulary.whole_tokens()))

    def compute(texts):
        encoder = _of_worker(("encode", id(shared.value)), lambda: Encoder(*shared.value))
        return [pa.array([encoder.of(t or "") for t in texts], pa.binary())]

    return _with_column(docs, [T.StructField("token_ids", T.BinaryType())], compute)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `decoded`, the text that the ids in `token_ids` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(packed):
        return [pa.array([shared.value.decode(unpack(ids or b"")) for ids in packed], pa.string())]

    return _with_column(encoded, [T.StructField("decoded", T.StringType())], compute, "token_ids")


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`, the number of tokens of the whole `text`."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, vocabulary.whole_tokens()))

    def compute(texts):
        counter = _of_worker(("count", id(shared.value)), lambda: Counter(*shared.value))
        return [pa.array([counter.of(t or "") for t in texts], pa.int64())]

    return _with_column(docs, [T.StructField("n_tokens", T.LongType())], compute)

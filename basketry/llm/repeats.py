"""Removal of long byte strings that occur more than once in a corpus.

A byte is removed if it lies in a string of `LENGTH` bytes that also starts
anywhere else, in the same text or another. Comparing all strings would need
several times the size of the corpus, so they are compared by anchors:

1. The `GAP + 1` first positions of a string compete by the hash of the bytes
   that follow; the lowest is the string's anchor. Equal strings have equal
   anchors, and an anchor serves all the strings between its neighbours.
2. The bytes that all strings of an anchor share are its core. An anchor whose
   core occurs once has no repeated string. If its context, all bytes of its
   strings, occurs twice, all its strings are repeated.
3. Only where one core has several contexts, which is at the ends of repeated
   passages, the strings themselves are compared, once for each context.

Cores with very many contexts are compared by a distributed count of string
hashes, others together in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.columns import set_aside
from basketry.llm.words import mix, text_slices

LENGTH = 400
GAP = 200
CORE = LENGTH - GAP
GRAM = 16
#: Contexts of a core that one task compares.
MAX_CONTEXTS = 10_000
_FACTOR = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(factor: int, n: int) -> np.ndarray:
    if len(_powers.get(factor, ())) < n:
        powers = np.full(max(n, 1 << 21), np.uint64(factor))
        powers[0] = 1
        _powers[factor] = np.multiply.accumulate(powers)
    return _powers[factor][:n]


class _Hashes:
    """Hashes of any stretches of some bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_VALUES[data] * _powers_of(_FACTOR, n)[1:], out=self.sums[1:])
        self.inverse = _powers_of(pow(_FACTOR, -1, 1 << 64), n)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def _find_anchors(data: np.ndarray, ends: np.ndarray, hashes: _Hashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of the strings within texts, and the first and last string start that each serves."""
    n = len(data) - GRAM + 1
    at = np.arange(max(n, 0), dtype=np.uint64)
    if n <= GAP:
        return (np.zeros(0, np.int64),) * 3
    grams = mix((hashes.sums[GRAM:] - hashes.sums[:n]) * hashes.inverse[:n])
    lowest = (grams & ~np.uint64((1 << 28) - 1)) | at  # of equal hashes, the first
    width = 1
    while 2 * width <= GAP + 1:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    rest = GAP + 1 - width
    lowest = np.minimum(lowest[: len(lowest) - rest], lowest[rest:])
    starts = np.arange(len(lowest))
    text = np.searchsorted(ends, starts, "right")
    inside = starts + LENGTH <= ends[np.minimum(text, len(ends) - 1)]
    starts, text = starts[inside], text[inside]
    anchor = (lowest[inside] & np.uint64((1 << 28) - 1)).astype(np.int64)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
    return anchor[new], starts[new], starts[np.append(new[1:], len(starts)) - 1]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            hashes = _Hashes(texts.data)
            anchor, first, last = _find_anchors(texts.data, texts.ends, hashes)
            text = np.searchsorted(texts.ends, first, "right")
            keys = batch.column("row_key").to_numpy()[texts.first_row + text]
            context = mix(hashes.of(first, last + LENGTH) + ((anchor - first) * 1000 + last - first).astype(np.uint64))
            begin = first - texts.starts[text]
            yield pa.record_batch(
                {
                    "core": pa.array(hashes.of(anchor, anchor + CORE).view(np.int64)),
                    "context": pa.array(context.view(np.int64)),
                    "row_key": pa.array(keys),
                    # First start in the text, how many starts follow it, and how far the anchor is.
                    "place": pa.array(begin << 16 | (last - first) << 8 | (anchor - first)),
                }
            )


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of contexts before and after their cores."""
    for batch in batches:
        found = []
        for text, places, cores, contexts in zip(*(batch.column(c) for c in ("text", "places", "cores", "contexts"))):
            data = text.as_buffer().to_pybytes()
            for place, core, context in zip(places.as_py(), cores.as_py(), contexts.as_py()):
                first, more, ahead = place >> 16, place >> 8 & 255, place & 255
                anchor = first + ahead
                found.append((core, context, ahead, more, data[first:anchor] + data[anchor + CORE : first + more + LENGTH]))
        columns = list(zip(*found)) or [[]] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["core", "context", "ahead", "more", "around"])


def _string_hashes(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and number within its context of each string of some contexts."""
    core, ahead, more = (batch.column(c).to_numpy() for c in ("core", "ahead", "more"))
    around = batch.column("around").to_pylist()
    sizes = np.array([len(a) for a in around])
    offset = np.cumsum(sizes) - sizes
    hashes = _Hashes(np.frombuffer(b"".join(around), np.uint8))
    row = np.repeat(np.arange(len(core)), more + 1)
    number = np.arange(len(row)) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)
    start = offset[row] + number
    whole = hashes.of(start, start + LENGTH - CORE) + (ahead[row] - number).astype(np.uint64)
    return mix(whole ^ mix(core.view(np.uint64)[row])), row, number


def _runs(context: np.ndarray, row: np.ndarray, number: np.ndarray) -> pa.RecordBatch:
    """Runs of consecutive repeated strings, as context, start and end."""
    new = np.append(True, (row[1:] != row[:-1]) | (number[1:] != number[:-1] + 1)) if len(row) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row)) - 1 if len(row) else first
    return pa.record_batch([context[row[first]], number[first], number[last]], ["context", "first", "last"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings of contexts that come sorted by core; whole cores are taken together."""
    waiting: list[pa.RecordBatch] = []

    def compared(table: pa.Table) -> pa.RecordBatch:
        hashes, row, number = _string_hashes(table.combine_chunks())
        _, where, count = np.unique(hashes, return_inverse=True, return_counts=True)
        again = count[where] > 1
        return _runs(table.column("context").to_numpy(), row[again], number[again])

    for batch in batches:
        for part in (batch.slice(i, 5000) for i in range(0, batch.num_rows, 5000)):
            core = part.column("core").to_numpy()
            cut = int(np.searchsorted(core, core[-1]))
            if cut or (waiting and waiting[-1].column("core")[-1].as_py() != core[-1]):
                yield compared(pa.Table.from_batches([*waiting, part.slice(0, cut)]))
                waiting = []
            waiting.append(part.slice(cut))
    if waiting:
        yield compared(pa.Table.from_batches(waiting))


def _hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 5000) for i in range(0, batch.num_rows, 5000)):
            hashes, row, number = _string_hashes(part)
            yield pa.record_batch([hashes.view(np.int64), part.column("context").to_numpy()[row], number], ["string", "context", "first"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, spans, kept = [], [], []
        for text, runs in zip(batch.column("text"), batch.column("runs").to_pylist()):
            data = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.zeros(0, np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            for run in runs or ():
                change[run["first"]] += 1
                change[run["last"] + LENGTH] -= 1
            gone = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
            spans.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
            removed.append(int(gone.sum()))
            kept.append(data[~gone].tobytes())
        names = ["removed_spans", "n_removed", "kept_bytes"]
        kinds = (pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.int64(), pa.binary())
        rest = batch.drop_columns(["runs"])
        yield pa.RecordBatch.from_arrays([*rest.columns, *(pa.array(c, k) for c, k in zip((spans, removed, kept), kinds))], [*rest.schema.names, *names])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Add removed_spans (start and end in bytes of UTF-8), n_removed and kept_bytes, replacing such columns.

    A NULL text counts as empty. A row that the table has twice counts as two
    texts, so its strings are repeated. Every occurrence of a string goes, the first too.
    """
    added = ("removed_spans", "n_removed", "kept_bytes")
    kept, bring_back = set_aside(docs, ["doc_id", "text"], added)
    keyed = kept.withColumn("row_key", F.xxhash64("doc_id", "text"))
    anchors = keyed.select("row_key", "text").mapInArrow(_anchors, "core long, context long, row_key long, place long")
    # One row for each context of a core, with one of the places where it stands.
    contexts = anchors.groupBy("core", "context").agg(F.count("*").alias("n"), F.min(F.struct("row_key", "place")).alias("one"))
    contexts = contexts.checkpoint()
    cores = contexts.groupBy("core").agg(F.count("*").alias("contexts"), F.sum("n").alias("n")).where("n > 1")
    repeated = contexts.join(cores.select("core", "contexts"), "core").checkpoint()

    several = repeated.where("contexts > 1").select("core", "context", "contexts", "one.*")
    wanted = several.groupBy("row_key").agg(
        F.collect_list("place").alias("places"), F.collect_list("core").alias("cores"), F.collect_list("context").alias("contexts")
    )
    texts = keyed.select("row_key", "text").join(wanted, "row_key").dropDuplicates(["row_key"]).drop("row_key")
    strings = texts.mapInArrow(_strings, "core long, context long, ahead long, more long, around binary")
    sizes = several.select("core", "contexts").distinct()
    strings = strings.join(sizes, "core").checkpoint()
    few, many = (strings.where(F.col("contexts") <= MAX_CONTEXTS), strings.where(F.col("contexts") > MAX_CONTEXTS))
    schema = "context long, first long, last long"
    partial = few.repartition("core").sortWithinPartitions("core").drop("contexts").mapInArrow(_compare, schema)
    rows = many.mapInArrow(_hash_rows, "string long, context long, first long")
    common = rows.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    partial = partial.union(rows.join(common, "string").select("context", "first", F.col("first").alias("last")))
    whole = repeated.where("n > 1").select("context", F.lit(0).cast("long").alias("first"), F.lit(-1).cast("long").alias("last"))
    runs = whole.union(partial).groupBy("context").agg(F.collect_list(F.struct("first", "last")).alias("runs")).checkpoint()

    begin, more = F.shiftright("place", 16), F.shiftright("place", 8).bitwiseAND(F.lit(255))
    of_text = (
        anchors.join(runs, "context")
        .select("row_key", "place", F.inline("runs"))
        .select("row_key", (begin + F.col("first")).alias("first"), (begin + F.when(F.col("last") < 0, more).otherwise(F.col("last"))).alias("last"))
        .groupBy("row_key").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    )
    fields = "array<struct<start:bigint,end:bigint>>"
    schema = kept.select("*", F.lit(None).cast(fields).alias("removed_spans"), F.lit(0).cast("long").alias("n_removed"), F.lit(b"").alias("kept_bytes")).schema
    return bring_back(keyed.join(of_text, "row_key", "left").drop("row_key").mapInArrow(_cut, schema), *added)

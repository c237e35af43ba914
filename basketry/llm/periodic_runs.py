"""Stretches of a text in which the same words come round again and again.

A run is a stretch of consecutive words with a smallest period q: words q apart
are identical. It is at least `MIN_LENGTH` words and two periods long, and no
neighbouring word extends it with the same period. Generated text that got
stuck, copied menus and padded pages consist of such runs.

Every word of a run occurs in it twice or more. So a text is first split at
the words that occur only once in it, then each piece at the words that occur
only once in the piece, and so on until no piece changes. Pieces too short for
a run are dropped. Ordinary text is gone after a few rounds.

What survives is scanned for each lag p. A run with period p has a stretch of
words that equal the word p further on, and that stretch holds a whole block of
every grid of blocks half its length. So only grid blocks are compared, n/p of
them for a piece of n words, and the scan of all lags takes n log n steps. Two
blocks of any length are compared in one step by the names of the groups of
1, 2, 4, ... words that they begin and end with; equal groups, and only those,
share a name. Nothing is sampled or cut off: every run is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.words import TextSlice, Words, text_slices

MIN_LENGTH = 12
#: Blocks compared at once, which bounds the memory of a scan.
SCAN_BLOCKS = 1_000_000
#: Pieces that still lose words after so many rounds are scanned as they are, which finds the same runs.
SPLIT_ROUNDS = 60
RUNS = T.ArrayType(
    T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")]), False
)


def _pieces(at: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the stretches of consecutive positions `at` within each `piece`, without the short ones."""
    opens = np.ones(len(at), bool)
    opens[1:] = (at[1:] != at[:-1] + 1) | (piece[1:] != piece[:-1])
    number = np.cumsum(opens) - 1
    long = np.bincount(number)[number] >= MIN_LENGTH if len(at) else opens
    return at[long], number[long]


def split_by_frequency(word: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that may lie in runs, in order, and the piece that each belongs to.

    `word` and `text` number the words and the texts that they stand in.
    """
    at, piece = _pieces(np.arange(len(word)), text)
    done = []
    kinds = int(word.max()) + 1 if len(word) else 1
    for _ in range(SPLIT_ROUNDS):
        if not len(at):
            break
        _, kind, count = np.unique(piece * kinds + word[at], return_inverse=True, return_counts=True)
        frequent = count[kind] > 1
        stable = np.ones(int(piece[-1]) + 1, bool)
        stable[piece[~frequent]] = False
        done.append(at[stable[piece]])
        open_ = frequent & ~stable[piece]
        at, piece = _pieces(at[open_], piece[open_])
    at = np.sort(np.concatenate([*done, at]))
    # Pieces of one text are apart by at least the word that split them.
    return _pieces(at, text[at])


def _names(word: np.ndarray, ends: np.ndarray, longest: int) -> np.ndarray:
    """Row k names the group of 2^k words from each position on, if its piece (up to `ends`) holds one."""
    names = [word.astype(np.int32)]
    size = 1
    while 2 * size <= longest:
        whole = np.flatnonzero(np.arange(len(word)) + 2 * size <= ends)
        pairs = names[-1][whole].astype(np.int64) * len(word) + names[-1][whole + size]
        row = np.zeros(len(word), np.int32)
        row[whole] = np.unique(pairs, return_inverse=True)[1]
        names.append(row)
        size *= 2
    return np.stack(names)


def _extend(names, at, lag, room, top, step) -> np.ndarray:
    """How many words before (`step` -1) or from (`step` 1) `at` on equal the word `lag` later, up to `room`."""
    found = np.zeros(len(at), np.int64)
    for k in range(top, -1, -1):
        size = 1 << k
        fits = np.flatnonzero(found + size <= room)
        begin = at[fits] + (found[fits] if step > 0 else -found[fits] - size)
        found[fits[names[k, begin] == names[k, begin + lag[fits]]]] += size
    return found


def scan_lags(word: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in `word`, cut into consecutive pieces."""
    none = np.zeros(0, np.int64)
    if not len(word):
        return none, none, none
    word = np.unique(word, return_inverse=True)[1]
    first = np.flatnonzero(np.diff(piece, prepend=-1))
    size = np.diff(np.append(first, len(word)))
    # One entry for each piece and lag.
    lags = size // 2
    begin, end = np.repeat(first, lags), np.repeat(first + size, lags)
    lag = np.arange(len(begin)) - np.repeat(np.cumsum(lags) - lags, lags) + 1
    # Words that must equal the one a lag later, and the blocks of half that length.
    least = np.maximum(MIN_LENGTH - lag, lag)
    block = (least + 1) // 2
    blocks = (end - begin - lag) // block
    level = np.frexp(block)[1] - 1
    names = _names(word, np.repeat(first + size, size), int(block.max()))
    total = np.cumsum(blocks)
    found = []
    start = 0
    while start < len(lag):
        before = total[start - 1] if start else 0
        stop = max(int(np.searchsorted(total, before + SCAN_BLOCKS, "right")), start + 1)
        entry = np.repeat(np.arange(start, stop), blocks[start:stop])
        number = np.arange(len(entry)) - (total[entry] - blocks[entry] - before)
        at, p, k = begin[entry] + number * block[entry], lag[entry], level[entry]
        tail = at + block[entry] - (1 << k)
        same = np.flatnonzero((names[k, at] == names[k, at + p]) & (names[k, tail] == names[k, tail + p]))
        if len(same):
            # Neighbouring blocks belong to one stretch.
            opens = np.ones(len(same), bool)
            opens[1:] = (same[1:] != same[:-1] + 1) | (entry[same[1:]] != entry[same[:-1]])
            head, last = same[opens], same[np.append(opens[1:], True)]
            of, p = entry[head], p[head]
            top = int(level[of].max())
            left, right = at[head], at[last] + block[of]
            left = left - _extend(names, left, p, np.minimum(block[of] - 1, left - begin[of]), top, -1)
            right = right + _extend(names, right, p, np.minimum(block[of] - 1, end[of] - p - right), top, 1)
            runs = right - left >= least[of]
            found.append(np.stack([left[runs], (right - left + p)[runs], p[runs]]))
        start = stop
    starts, lengths, periods = np.concatenate(found, axis=1) if found else (none, none, none)
    # A run also shows at the multiples of its period.
    order = np.lexsort((periods, lengths, starts))
    starts, lengths, periods = starts[order], lengths[order], periods[order]
    smallest = np.ones(len(order), bool)
    smallest[1:] = (starts[1:] != starts[:-1]) | (lengths[1:] != lengths[:-1])
    starts, lengths, periods = starts[smallest], lengths[smallest], periods[smallest]
    order = np.lexsort((periods, starts))
    return starts[order], lengths[order], periods[order]


def _collapse(texts: TextSlice, words: Words, kept: np.ndarray) -> pa.Array:
    """The `kept` words of each text, joined by one space."""
    change = np.zeros(len(texts.data) + 1, np.int64)
    change[words.begin[~kept]] += 1
    np.subtract.at(change, words.end[~kept], 1)
    stays = words.inside & (np.cumsum(change[:-1]) == 0)
    word = np.flatnonzero(kept)
    followed = word[:-1][words.text[word[:-1]] == words.text[word[1:]]]
    blank = words.end[followed]
    stays[blank] = True
    place = np.append(0, np.cumsum(stays))
    data = texts.data[stays]
    data[place[blank]] = 0x20
    offsets = np.append(place[texts.starts], place[texts.ends[-1:]]).astype(np.int32)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data))


def _runs_of(texts: TextSlice) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs and collapsed text of each text."""
    words = Words(texts)
    word = np.unique(words.hash, return_inverse=True)[1]
    at, piece = split_by_frequency(word, words.text)
    start, length, period = scan_lags(word[at], piece)
    start = at[start] if len(start) else start
    change = np.zeros(len(word) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.subtract.at(change, start + length, 1)
    kept = np.cumsum(change[:-1]) == 0
    text = words.text[start]
    of_text = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    rows = pa.StructArray.from_arrays(
        [pa.array(start - words.first[text]), pa.array(length), pa.array(period)],
        fields=[pa.field(name, pa.int64(), False) for name in RUNS.elementType.names],
    )
    runs = pa.ListArray.from_arrays(pa.array(of_text), rows, type=pa.list_(pa.field("element", rows.type, False)))
    return pa.array(words.counts), runs, _collapse(texts, words, kept)


def find_runs(docs: DataFrame) -> DataFrame:
    """Add the runs of each whole `text`, and the text without its repetitions.

    Adds `n_words`, `runs` (start as a word number from 0, length and period in
    words; by start, then period) and `collapsed`: the words, joined by one
    space, that no run holds after its first period. Columns of these names are
    replaced, others stay as they are. A NULL or empty text, or one of white
    space, has no words and no runs, and collapses to an empty text. Words are
    runs of characters other than space and U+0009 to U+000D. Each row is
    handled by itself, so repeated rows get the same result.
    """
    added = {"n_words": T.LongType(), "runs": RUNS, "collapsed": T.StringType()}
    others = docs.drop(*added)
    schema = T.StructType([*others.schema.fields, *(T.StructField(*field) for field in added.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                rows = batch.slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns, *_runs_of(texts)], [*rows.schema.names, *added])

    return others.mapInArrow(run, schema)


def summarise_runs(docs: DataFrame) -> DataFrame:
    """One row for each row of `docs` (doc_id, text): its longest run, and hashes of all runs and of the collapsed text.

    Of runs of the same length the first counts, then the one with the smaller
    period. A text without runs has NULL for the four columns of its longest run.
    """
    found = find_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

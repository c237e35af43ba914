"""Scores of texts under a word n-gram model with stupid backoff, trained on the same corpus.

The probability of a word after the `order` - 1 words before it is the share of
the whole n-gram among all that start alike. For an n-gram not seen elsewhere
it is `BACKOFF` times the probability after one word less, down to the word's
own share. A document is scored on the counts of all other documents: its own
are subtracted, or every text would look familiar.

Counting and looking up is a join of n-grams with their count table, both
partitioned by hash. The n-grams of a chunk of documents travel packed, as one
row for each part of the hash range, which takes a fraction of the space and
time of a row for each n-gram:

1. `_count` lists the distinct n-grams of each chunk with their counts.
2. `_total` adds them up over all chunks, for one part of the hash range at a
   time, and answers each chunk in its own order.
3. `_score` matches the answers with the n-grams of the chunk's documents.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.mixing import count_words
from basketry.llm.words import Words, text_slices

BACKOFF = 0.4
#: Words of an n-gram. Each further one takes about as much space and time again.
ORDER = 2
#: Bytes of text in a chunk, and those whose n-grams make up a part of the hash range, on average.
CHUNK_BYTES = 8_000_000
PART_BYTES = 12_000_000
#: Chunks and parts grow with the square root of a corpus beyond this size, up to `GROW` times as large,
#: since a row is written for each of both.
GROW_FROM_BYTES = 20_000_000_000
GROW = 4


def _ngrams(texts: pa.ChunkedArray, order: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Text of each word, and for each length up to `order` the n-grams' hashes and the positions of their first words."""
    column, n = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string()), 0
    of_text, hashes, firsts = [np.zeros(0, np.int64)], [[np.zeros(0, np.uint64)] for _ in range(order)], [[np.zeros(0, np.int64)] for _ in range(order)]
    for part in text_slices(column):
        found = Words(part, lower=True)
        of_text.append(found.text + part.first_row)
        for k in range(order):
            ngram, start = found.sequences(k + 1) if k else (found.hash, np.arange(len(found.hash)))
            hashes[k].append(ngram)
            firsts[k].append(start + n)
        n += len(found.hash)
    return np.concatenate(of_text), [(np.concatenate(h), np.concatenate(f)) for h, f in zip(hashes, firsts)]


def _packed(arrays) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def _count(n_parts: int, order: int):
    limits = np.array([((i << 64) // n_parts) for i in range(1, n_parts)], np.uint64)

    def run(table: pa.Table) -> pa.Table:
        _, ngrams = _ngrams(table.column("text"), order)
        keys, counts = np.unique(np.concatenate([hashes for hashes, _ in ngrams]), return_counts=True)
        cuts = np.searchsorted(keys, limits)
        chunk = table.column("chunk")[0].as_py()
        blocks = np.split(keys, cuts)
        return pa.table(
            {
                "part": pa.array(range(n_parts), pa.int64()),
                "chunk": pa.array([chunk] * n_parts, pa.int64()),
                "keys": _packed(blocks),
                "counts": _packed(np.split(counts.astype(np.uint32), cuts)),
            }
        )

    return run


def _total(table: pa.Table) -> pa.Table:
    blocks = [np.frombuffer(k.as_buffer(), np.uint64) for k in table.column("keys")]
    counts = np.concatenate([np.frombuffer(c.as_buffer(), np.uint32) for c in table.column("counts")])
    _, where = np.unique(np.concatenate(blocks), return_inverse=True)
    totals = np.bincount(where, counts)[where].astype(np.int64) if len(where) else np.zeros(0, np.int64)
    answers = np.split(totals, np.cumsum([len(b) for b in blocks])[:-1])
    return pa.table({"chunk": table.column("chunk"), "part": table.column("part"), "totals": _packed(answers)})


def _elsewhere(keys: np.ndarray, text: np.ndarray, known: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How often each n-gram occurs in other texts than its own."""
    at = np.searchsorted(known, keys)
    _, where, own = np.unique(text * len(known) + at, return_inverse=True, return_counts=True)
    return totals[at] - own[where]


def _score(corpus_words: int, order: int):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        text, ngrams = _ngrams(docs.column("text"), order)
        known = np.unique(np.concatenate([hashes for hashes, _ in ngrams]))
        blocks = answers.sort_by("part").column("totals")
        totals = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(b.as_buffer(), np.int64) for b in blocks)])
        n_words = np.bincount(text, minlength=docs.num_rows)
        others = np.maximum(corpus_words - n_words, 1)[text]
        shorter = _elsewhere(ngrams[0][0], text, known, totals)
        # A word that no other text has counts as seen half a time.
        score = np.log10(np.maximum(shorter, 0.5) / others)
        seen, first = shorter > 0, ngrams[0][1]
        for k, (hashes, first) in enumerate(ngrams[1:], 1):
            count = _elsewhere(hashes, text[first], known, totals)
            seen = count > 0
            score[first + k] += math.log10(BACKOFF)
            score[first[seen] + k] = np.log10(count[seen] / shorter[first[seen]])
            # By the position of the first word, for the n-grams that go on with one word more.
            shorter = np.zeros(len(text), np.int64)
            shorter[first] = count
        total = np.bincount(text, score, minlength=docs.num_rows)
        mean = np.divide(total, n_words, out=np.zeros(len(total)), where=n_words > 0)
        backed_off = np.bincount(text[first], ~seen, minlength=docs.num_rows).astype(np.int64)
        return pa.table(
            {
                "doc_id": docs.column("doc_id"),
                "n_words": pa.array(n_words.astype(np.int64)),
                "n_backed_off": pa.array(backed_off),
                "score": pa.array(mean, mask=n_words == 0),
            }
        )

    return run


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """For each row of `docs` (doc_id, text): doc_id, n_words, n_backed_off and score.

    `score` is the mean base-10 logarithm of the probability of the text's
    words, NULL for texts without words; `n_backed_off` counts the n-grams of
    `order` words that no other row has. Rows that the table has twice know each other.
    """
    sizes = docs.agg(F.sum(F.octet_length("text")).alias("bytes"), F.sum(count_words(F.col("text"))).alias("words")).first()
    size = sizes.bytes or 0
    grown = min(GROW, max(1.0, math.sqrt(size / GROW_FROM_BYTES)))
    n_chunks, n_parts = (max(1, math.ceil(size / (of * grown))) for of in (CHUNK_BYTES, PART_BYTES))
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_chunks)).cast("long")
    chunks = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", chunk.alias("chunk")).repartition("chunk")
    counted = chunks.groupBy("chunk").applyInArrow(_count(n_parts, order), "part long, chunk long, keys binary, counts binary")
    totals = counted.groupBy("part").applyInArrow(_total, "chunk long, part long, totals binary")
    return (
        chunks.groupBy("chunk")
        .cogroup(totals.groupBy("chunk"))
        .applyInArrow(_score(sizes.words or 0, order), "doc_id long, n_words long, n_backed_off long, score double")
    )

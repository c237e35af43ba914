"""Hard negatives for training embedding models: rows of another label that look almost like a positive.

Each anchor has its best rows of the same label as positives. A hard negative
of such a pair scores within a window below the positive's score: high enough
to be worth learning from, low enough not to be a wrongly labelled positive.

Scores are exact inner products of integer components. Rows are dealt into
blocks of bounded size, and groups of anchors meet every block; each keeps only
its best rows of a block, so what is gathered for an anchor stays small.

Within a block the vectors lie by dimension. An anchor reads the dimensions in
the order of its own largest components. After each few of them, the least and
most that the rest can still add bound every row's score. Rows that can no
longer reach a window, or the best rows of one, drop out; the few that remain
are scored to the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITIVES = 5
NEGATIVES = 10
#: Percent of the positive's score that a negative's score must lie between.
WINDOW_PERCENT = (30, 90)
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Rows of a block, and anchors that meet it together, on average.
BLOCK_ROWS = 8192
GROUP_ANCHORS = 256
#: Blocks of a task, on average, in very large tables.
TASK_BLOCKS = 64
#: Dimensions read before rows are dropped again.
STEP = 8
_LONG = (-(2**63), 2**63 - 1)
#: Whole numbers up to this are exact as doubles.
_EXACT = 2.0**53


class _Block:
    """Vectors by dimension, with the least and greatest component of each; shorter vectors end in zeros."""

    def __init__(self, rows: pa.StructArray):
        self.ids, self.labels, vectors = (rows.field(i) for i in range(3))
        self.ids = self.ids.to_numpy()
        self.labels = self.labels.to_numpy(zero_copy_only=False)
        size = pc.list_value_length(vectors).to_numpy()
        given = np.arange(size.max(initial=0)) < size[:, None]
        parts = np.zeros(given.shape)
        parts[given] = np.floor(SCALE * vectors.flatten().to_numpy().astype(np.float64))
        self.dimensions = np.ascontiguousarray(parts.T)
        self.least, self.most = parts.min(axis=0, initial=0), parts.max(axis=0, initial=0)

    def row(self, i: int) -> np.ndarray:
        return self.dimensions[:, i]


def _whole(numbers: np.ndarray) -> np.ndarray:
    """Doubles without a fraction as integers of any size."""
    return np.array([int(x) for x in numbers.ravel()], object).reshape(numbers.shape)


def _best_rows(block: _Block, vector: np.ndarray, rows: np.ndarray, windows: list[tuple], k: int) -> Iterator[tuple]:
    """For each window of scores (least, most), the `k` best of `rows` in it, with their scores."""
    n = min(len(vector), len(block.dimensions))
    order = np.argsort(-np.abs(vector[:n]), kind="stable")
    vector, least, most = vector[order], block.least[order], block.most[order]
    whole = float(np.abs(vector) @ np.maximum(-least, most)) >= _EXACT
    if whole:
        vector, least, most = _whole(vector), _whole(least), _whole(most)
    ends = np.sort(np.stack([vector * least, vector * most]), axis=0)
    # Least and most that the dimensions from each on can add.
    to_come = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1), ends.dtype)], axis=1)
    low, high = (list(bounds) for bounds in zip(*windows))
    score = np.zeros(len(rows), ends.dtype)
    for start in range(0, n, STEP):
        read = block.dimensions[order[start : start + STEP, None], rows]
        score = score + vector[start : start + STEP] @ (_whole(read) if whole else read)
        at_least, at_most = score + to_come[:, min(start + STEP, n)][:, None]
        spread = to_come[1, min(start + STEP, n)] - to_come[0, min(start + STEP, n)]
        for w in range(len(windows)):
            if spread <= high[w] - low[w]:  # else no row is sure to lie in the window
                sure = at_least[(at_least >= low[w]) & (at_most <= high[w])]
                if len(sure) > k:
                    low[w] = np.partition(sure, -k)[-k]
        fits = (at_most >= min(low)) & (at_least <= max(high))
        rows, score = rows[fits], score[fits]
    for w in range(len(windows)):
        found = np.flatnonzero((score >= low[w]) & (score <= high[w]))
        found = found[np.lexsort((block.ids[rows[found]], -score[found]))[:k]]
        yield rows[found], np.clip(score[found], *_LONG)


def _meet(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], same_label: bool, k: int, percent: tuple) -> DataFrame:
    """The `k` best rows of each block for each anchor, and for each of its positives if it has some.

    `anchors` and `rows` have id, label and vector; an anchor also has
    positives, an array of (id, score). `sizes` are their numbers of rows.
    """
    groups, blocks = -(-sizes[0] // GROUP_ANCHORS), max(-(-sizes[1] // BLOCK_ROWS), 1)
    number = lambda n: F.pmod(F.xxhash64("id"), F.lit(max(n, 1)))
    # A few tasks for each core, as each passes on its best rows for every anchor; a task has a bounded number of blocks.
    tasks = max(min(blocks, 4 * rows.sparkSession.sparkContext.defaultParallelism), blocks // TASK_BLOCKS)
    # Sets, so that repeated rows count once.
    dealt = (
        rows.withColumn("block", number(blocks))
        .repartition(tasks, "block")
        .groupBy("block")
        .agg(F.collect_set(F.struct("id", "label", "vector")).alias("rows"))
    )
    asked = anchors.groupBy(number(groups).alias("group")).agg(
        F.collect_set(F.struct("id", "label", "vector", "positives")).alias("anchors")
    )
    # Anchors are not copied for each block: Spark sends them to the blocks once if they are few, and else pairs partitions.
    pairs = dealt.crossJoin(asked).select("anchors", "rows")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                group, block = (pa.StructArray.from_arrays(x.flatten(), [f.name for f in x.type]) for x in (c[i].values for c in batch.columns))
                positives = group.field(3).to_pylist()
                group, block = _Block(group), _Block(block)
                found = []
                for a, (anchor, label) in enumerate(zip(group.ids, group.labels)):
                    alike = block.labels == label
                    open_rows = np.flatnonzero(alike & (block.ids != anchor) if same_label else ~alike)
                    pairs = positives[a] or [{"id": None, "score": None}]
                    # Percents of whole scores, rounded towards the inside of the window.
                    windows = [
                        (-np.inf, np.inf) if p["score"] is None else (-(-percent[0] * p["score"] // 100), percent[1] * p["score"] // 100)
                        for p in pairs
                    ]
                    for p, (at, score) in zip(pairs, _best_rows(block, group.row(a), open_rows, windows, k)):
                        found += [(anchor, p["id"], p["score"], *x) for x in zip(block.ids[at].tolist(), map(int, score))]
                columns = [pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 5
                yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "positive_id", "positive_score", "id", "score"])

    return pairs.mapInArrow(search, "anchor_id long, positive_id long, positive_score long, id long, score long")


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    percent: tuple[int, int] = WINDOW_PERCENT,
) -> DataFrame:
    """Hard negatives of each anchor and positive, best first.

    `rows` has vec_id (a long), label and embedding; other columns are ignored.
    `is_anchor` chooses the anchors by these columns. An anchor's positives are
    its best other rows of the same label; all of them, if there are fewer than
    `positives`. Returned are, for each positive, the first `negatives` rows of
    another label whose score is at least `percent[0]` and at most `percent[1]`
    percent of the positive's, with `rank` from 1. Equal scores go by vec_id.

    Rows with a NULL id, label or vector, or a component that is NULL or not
    finite, take no part. A repeated row counts once; an empty or short vector
    is filled up with zeros. A positive with a negative score has no negatives,
    and an anchor alone with its label has no rows. Scores beyond 64 bits count
    as the largest or smallest long.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~odd)
    vectors = [F.col("vec_id").cast("long").alias("id"), "label", F.col("embedding").alias("vector")]
    total, n_anchors = usable.agg(F.count(F.lit(1)), F.count_if(is_anchor)).first()
    sizes = (n_anchors, total)
    anchors = usable.where(is_anchor).select(*vectors).distinct()
    none = F.lit(None).cast("array<struct<id:bigint,score:bigint>>")
    candidates = _meet(anchors.withColumn("positives", none), usable.select(*vectors), sizes, True, positives, percent)
    first = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    best = candidates.withColumn("rank", first("anchor_id")).where(F.col("rank") <= positives)
    of_anchor = best.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("id", "score"))).alias("positives"))
    mined = _meet(anchors.join(of_anchor, "id"), usable.select(*vectors), sizes, False, negatives, percent)
    return (
        mined.withColumn("rank", first("anchor_id", "positive_id"))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )

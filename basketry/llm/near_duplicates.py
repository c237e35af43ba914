"""Near-duplicate documents by an inverted join over min-hash signatures.

Documents are compared as sets of 5-word shingles and linked at a Jaccard
similarity of 0.75 or more. The steps:

1. Documents with equal sets form a class; only classes are compared.
2. A signature of `SIGNATURE` min-hashes is taken of each set. Each of
   `COORDINATES` coordinates combines `COMBINED` of them, and a class is posted
   under every coordinate-value pair. Of a million pairs of sets at exactly
   0.75, about 24 share none, and step 6 drops about 6; more alike sets are
   missed less often.
3. Each posting list is first joined with its most typical member only (a
   prefix of one), which links the bulk of a group of copies at linear cost.
4. In lists whose members are still in different components, sketches of the
   signatures are compared, in blocks of bounded size. A sketch has 64 bytes, so
   pages that share a template but little else cost next to nothing here.
5. Only classes with a close sketch in another component go on. Their full sets
   are compared in blocks, until a link joins the two components.
6. Pairs whose signatures match too little are dropped; the others are
   confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import connected_components
from basketry.llm.words import TextSlice, Words, mix, text_slices

SHINGLE_WORDS = 5
#: In percent; sets are linked if 100 * shared >= this * united.
MIN_SIMILARITY = 75
SIGNATURE = 128
COORDINATES = 64
COMBINED = 5
#: Of SIGNATURE min-hashes; linked sets match in 96 on average, with a standard deviation of 4.9.
MIN_MATCHES = 74
#: Classes of a group that are compared with as many others in one task.
BLOCK = 512
#: Members of a posting list whose sketches are compared with as many others in one task.
LIST_BLOCK = 4096
_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 2**31, SIGNATURE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_CHOSEN = np.array([_RANDOM.choice(SIGNATURE, COMBINED, replace=False) for _ in range(COORDINATES)])
_POSITION = _RANDOM.integers(1, 2**63, (COORDINATES, COMBINED), dtype=np.uint64) | np.uint64(1)
_NIBBLE = np.uint64(4) * np.arange(16, dtype=np.uint64)


def shingle_sets(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of the texts, one after another, and where each text's begin.

    A text with fewer words than a shingle has its whole word sequence as one.
    """
    words = Words(texts, lower=True)
    shingles, start = words.sequences(SHINGLE_WORDS)
    text = words.text[start]
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(words.counts == n)
        if len(short):
            runs, first = words.sequences(n)
            own = np.isin(words.text[first], short)
            shingles = np.concatenate([shingles, mix(runs[own] + np.uint64(n))])
            text = np.concatenate([text, words.text[first][own]])
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _signatures(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Min-hashes of consecutive sets, none of them empty."""
    found = np.empty((len(begin), SIGNATURE), np.uint32)
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    for k, factor in enumerate(_FACTORS):
        found[:, k] = np.minimum.reduceat(high * factor, begin)
    return found


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, class, sketch and coordinate values of each text's set."""
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            shingles, bounds = shingle_sets(texts)
            size = np.diff(bounds)
            full = np.flatnonzero(size)
            node = np.zeros(len(texts), np.uint64)
            sketch = np.zeros((len(texts), SIGNATURE // 16), np.uint64)
            posted = np.zeros((len(texts), COORDINATES), np.uint64)
            if len(full):
                begin = bounds[:-1][full]
                node[full] = mix(np.add.reduceat(mix(shingles), begin) + size[full].astype(np.uint64))
                signature = _signatures(shingles, begin).astype(np.uint64)
                low = mix(signature) & np.uint64(15)
                sketch[full] = (low.reshape(len(full), -1, 16) << _NIBBLE).sum(axis=2, dtype=np.uint64)
                for c in range(COORDINATES):
                    posted[full, c] = mix((signature[:, _CHOSEN[c]] * _POSITION[c]).sum(axis=1, dtype=np.uint64))
            lists = lambda table: pa.ListArray.from_arrays(
                pa.array(np.arange(0, table.size + 1, table.shape[1], dtype=np.int32)), pa.array(table.ravel().view(np.int64))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").slice(texts.first_row, len(texts)),
                    "text_key": batch.column("text_key").slice(texts.first_row, len(texts)),
                    "n_shingles": pa.array(size.astype(np.int64)),
                    "node": pa.array(node.view(np.int64), mask=size == 0),
                    "sketch": lists(sketch),
                    "posted": lists(posted),
                }
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            shingles, bounds = shingle_sets(texts)
            packed = [shingles[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.record_batch({"node": batch.column("node").slice(texts.first_row, len(texts)), "shingles": pa.array(packed, pa.binary())})


def _linked(x: np.ndarray, y: np.ndarray) -> bool:
    at = np.minimum(np.searchsorted(x, y), len(x) - 1)
    shared = int((x[at] == y).sum())
    return 100 * shared >= MIN_SIMILARITY * (len(x) + len(y) - shared)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = ([np.frombuffer(s.as_buffer(), np.uint64) for s in batch.column(c)] for c in ("set_a", "set_b"))
        linked = pa.array([_linked(x, y) for x, y in zip(*sets)], pa.bool_())
        yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(linked)


def _shared_minima(sketches: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Min-hashes that each of some sketches has in common with another, up to chance matches."""
    differ = sketches ^ other
    differ |= differ >> np.uint64(1)
    differ |= differ >> np.uint64(2)
    return SIGNATURE - np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(axis=1, dtype=np.int64)


def _compare_blocks(table: pa.Table) -> pa.Table:
    """Links between different components, among the classes of two blocks or within one.

    Two components that a link has joined are not compared further.
    """
    node, component, block = (table.column(c).to_numpy() for c in ("node", "component", "block"))
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles")]
    sketch = np.array(table.column("sketch").to_pylist(), np.int64).view(np.uint64)
    i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
    found, joined = [], set()
    for x in np.flatnonzero(block == i):
        y = np.flatnonzero((block == j) & (component != component[x]) & ((node > node[x]) if i == j else True))
        for k in y[_shared_minima(sketch[y], sketch[x]) >= MIN_MATCHES]:
            pair = (min(component[x], component[k]), max(component[x], component[k]))
            if pair not in joined and _linked(sets[x], sets[k]):
                joined.add(pair)
                found.append((node[x], node[k]))
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _near_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of each row with a close sketch in another component, one row for each.

    `other` names the same component for all that close sketches bring together in the row.
    """
    for batch in batches:
        found = []
        for row in range(batch.num_rows):
            i, j = (batch.column(c)[row].as_py() for c in ("i", "j"))
            node, component, block, sketch = batch.column("members")[row].values.flatten()
            node, block = node.to_numpy(), block.to_numpy()
            names, component = np.unique(component.to_numpy(), return_inverse=True)
            sketch = sketch.flatten().to_numpy().view(np.uint64).reshape(len(node), -1)
            together, close = np.arange(len(names)), np.zeros(len(node), bool)
            right = np.flatnonzero(block == j)
            for x in np.flatnonzero(block == i):
                y = right[component[right] != component[x]]
                y = y[_shared_minima(sketch[y], sketch[x]) >= MIN_MATCHES]
                if len(y):
                    close[y] = close[x] = True
                    met = np.unique(together[np.append(component[y], component[x])])
                    if len(met) > 1:
                        together[np.isin(together, met)] = met[0]
            found.append(np.stack([node[close], names[component[close]], names[together[component[close]]]]))
        columns = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        yield pa.record_batch([pa.array(c) for c in columns], ["node", "component", "other"])


def _in_block_pairs(rows: DataFrame, size: Column, most: int, *columns: str) -> DataFrame:
    """`rows` of groups of the given `size` with their `block` of `most` rows on average, once for
    each pair of blocks i <= j of the group that the block is in."""
    n_blocks = F.ceil(size / most).cast("long")
    each = F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)).alias("another")
    return rows.select(*columns, F.pmod("node", n_blocks).alias("block"), each).withColumns(
        {"i": F.least("block", "another"), "j": F.greatest("block", "another")}
    ).drop("another")


def _matches(one: str, other: str) -> Column:
    """Min-hashes that two sketches have in common, up to chance matches of one in sixteen."""
    total = F.lit(SIGNATURE)
    for i in range(SIGNATURE // 16):
        x = F.col(one)[i].bitwiseXOR(F.col(other)[i])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        total = total - F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    return total


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of `docs` (doc_id, text): doc_id, text_key, n_shingles and component_id.

    `component_id` is the smallest doc_id that can be reached over links. Texts
    without words are linked with nothing and have their own id; so have rows
    that are alone. Rows without an id take part, but never name a component.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    schema = "doc_id long, text_key long, n_shingles long, node long, sketch array<long>, posted array<long>"
    described = keyed.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(_describe, schema).checkpoint()
    classes = described.where("node is not null").dropDuplicates(["node"])

    # Posting lists with two members or more.
    posted = classes.select("node", F.posexplode("posted").alias("coordinate", "value"))
    lists = posted.groupBy("coordinate", "value").agg(F.count("*").alias("n")).where("n > 1")
    shared = posted.join(lists, ["coordinate", "value"]).checkpoint()
    typical = shared.groupBy("node").agg(F.sum("n").alias("met"))
    known = shared.select("node").distinct()
    sketches = classes.select("node", "sketch").join(known, "node").checkpoint()
    texts = classes.select("node", "text_key").join(known, "node")
    sets = (
        keyed.select("text", "text_key").join(texts, "text_key").dropDuplicates(["node"]).select("node", "text")
        .mapInArrow(_sets, "node long, shingles binary").checkpoint()
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Links among `pairs` (a, b)."""
        side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}"))
        return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_confirm, "a long, b long")

    def sketch_of(name: str) -> DataFrame:
        return sketches.select(F.col("node").alias(name), F.col("sketch").alias(f"sketch_{name}"))

    enough = _matches("sketch_a", "sketch_b") >= MIN_MATCHES
    centres = shared.join(typical, "node").groupBy("coordinate", "value").agg(F.max_by("node", F.struct("met", "node")).alias("b"))
    to_centre = shared.join(centres, ["coordinate", "value"]).where("node <> b").select(F.col("node").alias("a"), "b").distinct()
    close = to_centre.join(sketch_of("a"), "a").join(sketch_of("b"), "b").where(enough).select("a", "b")
    first_links = confirmed(close).checkpoint()
    labels = connected_components(first_links)

    # Lists whose members are still in different components.
    placed = shared.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = placed.groupBy("coordinate", "value").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("size"))
    open_lists = placed.join(split.where("x < y").select("coordinate", "value", "size"), ["coordinate", "value"]).join(sketches, "node")
    near = (
        _in_block_pairs(open_lists, F.col("size"), LIST_BLOCK, "coordinate", "value", "node", "component", "sketch")
        .groupBy("coordinate", "value", "i", "j")
        .agg(F.collect_list(F.struct("node", "component", "block", "sketch")).alias("members"))
        .select("i", "j", "members")
        .mapInArrow(_near_components, "node long, component long, other long")
        .distinct()
        .checkpoint()
    )
    # Components that sketches bring together, and their classes that are close to another one.
    together = connected_components(near.select(F.col("component").alias("a"), F.col("other").alias("b")))
    close = near.select("node", "component").distinct().join(together.select(F.col("node").alias("component"), F.col("component").alias("group")), "component")
    sizes = close.groupBy("group").agg(F.count("*").alias("size"))
    unsettled = _in_block_pairs(
        close.join(sizes, "group").join(sketches, "node").join(sets, "node"), F.col("size"), BLOCK, "group", "node", "component", "sketch", "shingles"
    )
    across = unsettled.groupBy("group", "i", "j").applyInArrow(_compare_blocks, "a long, b long")
    links = first_links.union(across).checkpoint()
    members = connected_components(links)

    grouped = described.select("doc_id", "text_key", "n_shingles", "node").join(members, "node", "left")
    group = F.coalesce("component", "node")
    smallest = grouped.where("node is not null").groupBy(group.alias("group")).agg(F.min("doc_id").alias("smallest"))
    return grouped.withColumn("group", group).join(smallest, "group", "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest doc_id.

    Texts without words are near duplicates of nothing. Of rows with equal id
    and text one stays; in a group without any id, one row of each text.
    """
    groups = group_near_duplicates(docs)
    own_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id")
    chosen = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(own_id, "text_key").distinct()
    keyed = docs.select(F.struct("*").alias("row"), own_id, F.xxhash64("text").alias("text_key"))
    return keyed.join(chosen, ["id", "text_key"]).dropDuplicates(["id", "text_key"]).select("row.*")

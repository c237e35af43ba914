"""Mined hard negatives against a plain ranking of all rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from basketry.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string, vector string"


def plain(rows, every, positives=5, negatives=10):
    usable = {}
    for vec_id, label, vector, *_ in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = (label, [math.floor(256 * x) for x in vector])
    found = []
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        score = {i: sum(a * b for a, b in zip(vector, v)) for i, (_, v) in usable.items()}
        ranked = sorted(usable, key=lambda i: (-score[i], i))
        for positive in [i for i in ranked if usable[i][0] == label and i != anchor][:positives]:
            s = score[positive]
            fits = [i for i in ranked if usable[i][0] != label and 30 * s <= 100 * score[i] <= 90 * s]
            found += [(anchor, positive, n, i, s, score[i]) for n, i in enumerate(fits[:negatives], 1)]
    return sorted(found)


def vectors(n, dimensions, grain=None):
    generator = random.Random(n)
    value = lambda: generator.gauss(0.05, 0.2) if grain is None else generator.randrange(-1, 3) * grain
    return [(i, generator.randrange(4), [value() for _ in range(dimensions)], "kept", "kept") for i in range(n)]


ODD = [
    (900, None, [1.0] * 20, None, None),
    (901, 1, None, None, None),
    (910, 1, [1.0, None] * 10, None, None),
    (920, 2, [float("nan")] * 20, None, None),
    (930, 2, [float("inf")] + [0.5] * 19, None, None),
    (940, 3, [], None, None),
    (950, 3, [0.5, 0.25], None, None),
    (960, 9, [0.5] * 20, None, None),  # alone with its label
    (None, 1, [0.5] * 20, None, None),
]


@pytest.mark.parametrize("grain", [None, 0.25])  # the coarse values give many equal scores
def test_negatives_equal_a_plain_ranking(spark, monkeypatch, grain):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 7)
    rows = vectors(600, 20, grain) + ODD
    df = spark.createDataFrame(rows + rows[:30], SCHEMA).repartition(3)
    got = sorted(map(tuple, hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()))
    assert got == plain(rows, 10)
    assert len(got) > 500


def test_components_too_large_for_doubles_are_exact(spark):
    generator = random.Random(2)
    rows = [(i, i % 2, [generator.choice([2.0**22 + generator.random(), 1.0, -3.5]) for _ in range(9)], "", "") for i in range(60)]
    df = spark.createDataFrame(rows, SCHEMA.replace("float", "double"))
    got = sorted(map(tuple, hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 5 == 0).collect()))
    assert got == plain(rows, 5)
    assert max(r[4] for r in got) > 2**53


def test_tables_without_anchors_or_rows(spark):
    df = spark.createDataFrame(vectors(20, 5), SCHEMA)
    assert hard_negatives.mine_hard_negatives(df, F.lit(False)).count() == 0
    assert hard_negatives.mine_hard_negatives(df.where("false"), F.lit(True)).count() == 0


def test_anchors_are_not_copied_for_each_block(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 20)
    df = spark.createDataFrame(vectors(200, 5), SCHEMA)
    mined = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert "Generate" not in mined._jdf.queryExecution().optimizedPlan().toString()
    assert mined.count() > 0

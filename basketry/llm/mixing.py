"""Mixing sources: temperature-scaled weights, realised as budgeted blocks.

A source with share s of all tokens gets a weight in proportion to s ** a. The
exponent a is found by bisection: the largest flattening that keeps the mix's
entropy at its target and repeats no source more often than allowed. Each
source then fills its part of the token budget with passes over its documents
in a keyed random order, and the passes are cut into blocks so that every block
holds the sources in proportion to their weights.

The order within a source is that of a hash, cut into ranges of hash values:
running token counts are taken within a range and continued by the totals of
the ranges before, so a source with most of the rows is spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_REPEATS = 4.0
#: Where the target entropy lies between that of the natural shares (0) and that of equal weights (1).
EVENNESS = 0.5
BLOCK_TOKENS = 1_000_000
RANGE_ROWS = 5_000
STEPS = 20


def count_words(text: Column) -> Column:
    """Runs of characters that aren't white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def estimate_tokens(text: Column) -> Column:
    """Pieces of up to five Latin letters or two digits, and every other character that isn't white space; 0 for NULL.

    Grows with the length of a text in scripts without spaces and of encoded
    data too, as the tokens of a vocabulary do.
    """
    return F.coalesce(F.regexp_count(text, F.lit(r"[A-Za-z]{1,5}|[0-9]{1,2}|\S")), F.lit(0)).cast("long")


def source_weights(
    sources: DataFrame, budget: float, evenness: float = EVENNESS, max_repeats: float = MAX_REPEATS
) -> tuple[DataFrame, float]:
    """Add `weight` to `sources` (source, tokens), and return the exponent too.

    The exponent is the smallest in 0 to 1 for which the entropy does not
    exceed its target and no source is repeated more than `max_repeats` times;
    1, the natural shares, if none is. Each step of the bisection is one
    aggregation, so the number of sources isn't limited.
    """
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    used = sources.where("tokens > 0").withColumn("log_share", F.log(F.col("tokens") / F.lit(float(max(total, 1)))))

    def mix_at(exponent: float) -> tuple[float, float, float]:
        """Sum of the scaled shares, entropy of the weights and repetitions of the most repeated source."""
        scaled = F.exp(F.col("log_share") * exponent)
        row = used.agg(
            F.sum(scaled).alias("z"),
            F.sum(scaled * F.col("log_share") * exponent).alias("s"),
            F.max(scaled / F.col("tokens")).alias("r"),
            F.count("*").alias("n"),
        ).first()
        if not row.n:
            return 1.0, 0.0, 0.0
        return row.z, math.log(row.z) - row.s / row.z, row.r / row.z * budget

    natural, even = mix_at(1.0)[1], mix_at(0.0)[1]
    target = natural + evenness * (even - natural)
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        middle = (low + high) / 2
        _, entropy, repeats = mix_at(middle)
        if entropy > target or repeats > max_repeats:
            low = middle
        else:
            high = middle
    weight = F.when(F.col("tokens") > 0, F.exp(F.log(F.col("tokens") / F.lit(float(max(total, 1)))) * high)).otherwise(0.0)
    return sources.withColumn("weight", weight / F.lit(mix_at(high)[0])), high


def mix_sources(
    docs: DataFrame,
    budget_share: float = 1.0,
    evenness: float = EVENNESS,
    max_repeats: float = MAX_REPEATS,
    block_tokens: int = BLOCK_TOKENS,
    seed: str = "mix",
    tokens: Column | None = None,
) -> DataFrame:
    """The rows of `docs` as often as the mix takes them, with their place in it.

    Adds n_tokens, pass (from 0), block and block_order; reading by block, then
    block_order, gives the training order. Columns of those names are replaced.
    `tokens` is the number of tokens of each row, such as the column that
    `bpe.count_tokens` adds; without it, `estimate_tokens` gives the number. The budget is `budget_share` of all tokens. A
    source's last document may exceed its part of the budget. Rows without a
    source form one of their own. Texts without tokens cost nothing and come once.
    """
    columns = [c for c in docs.columns if c not in ("n_tokens", "pass", "block", "block_order")]
    own = F.xxhash64(F.lit(seed), F.col("doc_id"), F.xxhash64("text"))
    counted = estimate_tokens(F.col("text")) if tokens is None else F.coalesce(tokens, F.lit(0)).cast("long")
    rows = docs.select(
        F.struct(*columns).alias("row"),
        counted.alias("n_tokens"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("_source"),
        own.alias("_key"),
    )
    light = rows.select("_source", "_key", "n_tokens")
    # Ranges of hash values, each with about RANGE_ROWS rows of the largest source.
    bits = min(40, max(0, math.ceil(math.log2(max(1, docs.count() / RANGE_ROWS)))))
    part = F.shiftrightunsigned("_key", 64 - bits) if bits else F.lit(0).cast("long")
    ranges = light.groupBy("_source", part.alias("_range")).agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    sources = ranges.groupBy(F.col("_source").alias("source")).agg(F.sum("tokens").alias("tokens")).checkpoint()
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    budget = total * budget_share
    weighted, _ = source_weights(sources, budget, evenness, max_repeats)
    n_blocks = max(1, math.ceil(budget / block_tokens))

    before = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    plan = ranges.select(
        "_source", "_range", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("_before")
    ).join(
        weighted.select(
            F.col("source").alias("_source"),
            F.col("tokens").alias("_size"),
            (F.col("weight") * budget).alias("_budget"),
        ),
        "_source",
    )
    order = Window.partitionBy("_source", "_range").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_range", part).withColumn("_within", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)))
    at = F.col("_before") + F.col("_within")
    passes = F.when(F.col("n_tokens") == 0, F.lit(1)).otherwise(F.ceil((F.col("_budget") - at) / F.col("_size")))
    copies = F.when(passes > 0, F.sequence(F.lit(0).cast("long"), passes.cast("long") - 1)).otherwise(
        F.array().cast("array<bigint>")
    )
    progress = F.coalesce((F.col("pass") * F.col("_size") + at) / F.nullif(F.col("_budget"), F.lit(0.0)), F.lit(0.0))
    return (
        placed.join(plan, ["_source", "_range"])
        .withColumn("pass", F.explode(copies))
        .withColumn("block", F.least(F.floor(progress * n_blocks), F.lit(n_blocks - 1)).cast("long"))
        .withColumn("block_order", F.xxhash64("_key", "pass", F.lit("block")))
        .select("row.*", "n_tokens", "pass", "block", "block_order")
    )

"""From raw order lines to the clean sales table.

The steps run in a fixed order, because the order changes the result:

1. drop lines whose quantity is not positive (cancellations, stock
   adjustments and NULL quantities);
2. keep one line per (transaction, product, quantity), the first by date,
   then price, customer, country and name, ascending with NULLs first;
3. keep one country and dates before a cutoff. Deduplication comes first, so a
   key whose first line is out of scope drops out entirely;
4. add amount, month and day of the week.

Revenue in the clean table is gross: cancellations are dropped, not netted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import day_of_week, year_month
from basketry.functions.marks import mark_keys
from basketry.schema import (
    CLEAN_COLUMNS,
    DEDUP_KEYS,
    DEDUP_ORDER,
    DEFAULT_BEFORE,
    DEFAULT_COUNTRY,
    SOURCE_COLUMNS,
)


def drop_cancellations(raw: DataFrame) -> DataFrame:
    """Keep lines with quantity > 0; NULL quantities are dropped too."""
    return raw.filter(F.col("quantity") > 0)


def deduplicate_lines(
    raw: DataFrame,
    keys: Sequence[str] = DEDUP_KEYS,
    order: Sequence[str] = DEDUP_ORDER,
) -> DataFrame:
    """Keep the first line of every key group; NULL keys form groups of their own.

    Lines tied on every column of `order` are told apart by the remaining
    columns (on raw lines, the arrival time `loaded_at`), so the survivor is
    the same on every run. `raw` may lack the last columns of `order`: lines that
    differ only there are then the same line.

    Lines are dealt out by key before they are ranked. Spark would otherwise sort
    whole input files to drop repeats before the shuffle, which spills them to
    disk and hardly ever pays, as few lines repeat. A key repeated very often is
    sorted by one task, on disk if need be.
    """
    ties = [c for c in raw.columns if c not in order and c not in keys]
    ranked_by = [c for c in (*order, *ties) if c in raw.columns]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in ranked_by])
    return raw.repartition(*keys).withColumn("_line_rank", F.row_number().over(w)).filter("_line_rank = 1").drop("_line_rank")


def drop_repeats(raw: DataFrame, keys: Sequence[str] = DEDUP_KEYS, order: Sequence[str] = DEDUP_ORDER) -> DataFrame:
    """The lines that `deduplicate_lines` keeps, for large tables in which few lines repeat.

    Only hashes of the keys are shuffled, to find those that may repeat. Their
    lines are deduplicated, and all others stay where they are: with their
    transaction, if `raw` holds it together.
    """
    # Five bytes tell keys apart well enough; the others are zeros, which take little room in the shuffle.
    hashes = raw.select(F.xxhash64(*keys).bitwiseAND((1 << 40) - 1).alias("_hash"))
    repeated = hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("_lines")).where("_lines > 1").select("_hash")
    marked = mark_keys(raw, keys, repeated, "_may_repeat")
    single, others = (marked.where(rows).drop("_may_repeat") for rows in ("NOT _may_repeat", "_may_repeat"))
    return single.unionByName(deduplicate_lines(others, keys, order))


def restrict_scope(
    lines: DataFrame,
    before: str | None = DEFAULT_BEFORE,
    country: str | None = DEFAULT_COUNTRY,
) -> DataFrame:
    """Keep dates strictly before `before` and the exact `country` (NULL fails both).

    Passing None for either drops that restriction.
    """
    out = lines
    if before is not None:
        out = out.filter(F.col("transaction_date") < F.lit(before).cast("date"))
    if country is not None:
        out = out.filter(F.col("country") == F.lit(country))
    return out


def enrich_sales(lines: DataFrame) -> DataFrame:
    """Add amount = price x quantity (exact decimal), 'yyyy-MM' and 'Mon'..'Sun'."""
    return lines.withColumns(
        {
            "amount": F.col("price") * F.col("quantity"),
            "year_month": year_month("transaction_date"),
            "day_of_week": day_of_week("transaction_date"),
        }
    ).select(*[c for c in CLEAN_COLUMNS if c in {*lines.columns, *CLEAN_COLUMNS[len(SOURCE_COLUMNS) :]}])


def clean_sales(
    raw: DataFrame,
    before: str | None = DEFAULT_BEFORE,
    country: str | None = DEFAULT_COUNTRY,
    names: bool = True,
) -> DataFrame:
    """The clean sales table: the four cleaning steps in their fixed order.

    Without `names` the table lacks product_name, the widest column, which then
    isn't shuffled either. All other columns are the same.
    """
    # The arrival time only tells apart lines that are alike in the clean table.
    used = [c for c in SOURCE_COLUMNS if names or c != "product_name"]
    return (
        raw.select(*used)
        .transform(drop_cancellations)
        .transform(drop_repeats)
        .transform(restrict_scope, before, country)
        .transform(enrich_sales)
    )

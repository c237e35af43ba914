"""Keeping the clean sales table, and what is derived from it, up to date with later deliveries.

Two tables are kept. `HELD` has the first line of every key among all lines
with a positive quantity seen so far, in every country and on every date: a
later line replaces the held one only if it comes first in the dedup order, and
that test needs the held line even when it is out of the reporting scope.
`CLEAN` is the reporting table derived from it. Both, and all reports that a
job derives from them, change in one version (see `basketry.sources.versions`),
so readers never see a table that its reports don't match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import year_month
from basketry.functions.marks import mark_keys
from basketry.operators import cleaning, rfm
from basketry.plans.jobs import STANDARD_REPORTS
from basketry.schema import DEDUP_KEYS, DEDUP_ORDER, DEFAULT_BEFORE, DEFAULT_COUNTRY, MONEY, SOURCE_COLUMNS
from basketry.sources.versions import Draft, VersionedTables

HELD, CLEAN = "held_lines", "clean_sales"
#: Writes derived tables into a draft; gets the months whose clean sales changed, or None for all.
Derive = Callable[[Draft, list[str | None] | None], None]


def _first_lines(raw: DataFrame) -> DataFrame:
    # The arrival time isn't kept, so it needn't be shuffled either.
    return cleaning.drop_repeats(cleaning.drop_cancellations(raw).select(*SOURCE_COLUMNS)).select(
        *SOURCE_COLUMNS, year_month("transaction_date").alias("year_month")
    )


def _to_clean(held: DataFrame, before: str | None, country: str | None) -> DataFrame:
    return cleaning.enrich_sales(cleaning.restrict_scope(held.select(*SOURCE_COLUMNS), before, country))


def mark_delivered(lines: DataFrame, delivery: DataFrame) -> DataFrame:
    """Add `maybe_delivered`, which is false only for lines whose key no line of `delivery` has.

    `lines` aren't shuffled and stay in their order.
    """
    return mark_keys(lines, DEDUP_KEYS, delivery.select(F.xxhash64(*DEDUP_KEYS)), "maybe_delivered")


def of_delivered_keys(lines: DataFrame, delivery: DataFrame) -> DataFrame:
    """All `lines` with a key of `delivery`, the only ones that it can change, and few others."""
    return mark_delivered(lines, delivery).where("maybe_delivered").drop("maybe_delivered")


def start_tables(
    raw: DataFrame,
    tables: VersionedTables,
    before: str | None = DEFAULT_BEFORE,
    country: str | None = DEFAULT_COUNTRY,
    derive: Derive | None = None,
) -> int:
    """Publish a version made from a first delivery alone; returns its number."""
    draft = tables.draft()
    draft.write_months(HELD, _first_lines(raw))
    draft.write_months(CLEAN, _to_clean(draft.read(HELD), before, country), None, True)
    if derive:
        derive(draft, None)
    return draft.publish()


def apply_delivery(
    delivery: DataFrame,
    tables: VersionedTables,
    before: str | None = DEFAULT_BEFORE,
    country: str | None = DEFAULT_COUNTRY,
    derive: Derive | None = None,
) -> int:
    """Merge a later delivery, so that the tables equal a rebuild over all lines; returns the version published.

    A delivered line replaces the held line of its key only if it comes first
    in the dedup order; a new key is inserted. Only the months of replaced and
    inserted lines are written. A delivery that changes nothing, such as one
    applied before, publishes nothing.
    """
    draft = tables.draft()
    held = mark_delivered(draft.read(HELD), cleaning.drop_cancellations(delivery))
    # Only these lines are shuffled to be compared; all others stay as they are.
    possible = held.where("maybe_delivered").drop("maybe_delivered")
    order = lambda prefix: F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in DEDUP_ORDER])
    offered = _first_lines(delivery)
    new = offered.select(*[F.col(c).alias(f"new_{c}") for c in offered.columns])
    old = possible.select(*[F.col(c).alias(f"old_{c}") for c in possible.columns], F.lit(True).alias("old"))
    match = new.join(old, [F.col(f"new_{k}").eqNullSafe(F.col(f"old_{k}")) for k in DEDUP_KEYS], "left")
    # Structs are compared field by field with NULL first, as in the dedup order.
    wins = match.where(F.col("old").isNull() | (order("new_") < order("old_"))).persist()
    try:
        left = wins.where("old").select(F.col("old_year_month").alias("month"))
        months = [r.month for r in left.union(wins.select("new_year_month")).distinct().collect()]  # calendar months
        if not months:
            return draft.version - 1
        touched = F.col("year_month").isin([m for m in months if m is not None])
        touched = touched | F.col("year_month").isNull() if None in months else touched
        keys = wins.select(*[F.col(f"new_{k}") for k in DEDUP_KEYS])
        kept = possible.where(touched).join(keys, [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in DEDUP_KEYS], "left_anti")
        moved = kept.unionByName(wins.select(*[F.col(f"new_{c}").alias(c) for c in possible.columns]))
        unmoved = held.where(touched & ~F.col("maybe_delivered")).drop("maybe_delivered")
        draft.write_months(HELD, unmoved.unionByName(moved.hint("rebalance", F.col("year_month"))), months, True)
    finally:
        wins.unpersist()
    draft.write_months(CLEAN, _to_clean(draft.read(HELD).where(touched), before, country), months, True)
    if derive:
        derive(draft, months)
    return draft.publish()


# Reports published with the tables.

MONTHLY_FIGURES = "monthly_figures"


def derive_reports(draft: Draft, months: list[str | None] | None = None) -> None:
    """Write every standard report over the draft's clean sales, and the figures of the changed months."""
    sales = draft.read(CLEAN)
    for name, report in STANDARD_REPORTS:
        draft.write(name, report(sales))
    draft.write("rfm_segment_sizes", rfm.rfm_segment_sizes(draft.read("customer_segmentation")))
    changed = sales if months is None else sales.where(F.col("year_month").isin([m for m in months if m is not None]))
    figures = changed.groupBy("year_month").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.countDistinct("transaction_no").alias("transactions"),
        F.countDistinct("customer_no").alias("customers"),
    )
    draft.write_months(MONTHLY_FIGURES, figures, months)


def compare_figures(tables: VersionedTables, old: int, new: int) -> DataFrame:
    """Revenue, transactions and customers of each month in two versions; 0 where a month has no sales."""
    names = ("revenue", "transactions", "customers")
    side = lambda version, suffix: tables.read(MONTHLY_FIGURES, version).select(
        "year_month", *[F.col(c).alias(f"{c}_{suffix}") for c in names]
    )
    both = side(old, "before").join(side(new, "after"), "year_month", "full")
    value = lambda c: F.coalesce(c, F.lit(0)).cast(MONEY if c.startswith("revenue") else "long")
    return both.select(
        "year_month",
        value("revenue_before").alias("revenue_before"),
        value("revenue_after").alias("revenue_after"),
        (value("revenue_after") - value("revenue_before")).cast(MONEY).alias("revenue_change"),
        *[value(f"{c}_{suffix}").alias(f"{c}_{suffix}") for c in names[1:] for suffix in ("before", "after")],
    )

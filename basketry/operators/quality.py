"""Data-quality audits of the raw lines.

Each audit is one scan with column expressions. The NULL audit turns the eight
per-column checks into a single pass that emits one row per NULL column.
Duplicate positions are numbered in the dedup order. Exact copies of a line
are counted in a partial aggregate first, and positions are then counted over
distinct line versions, never over raw copies. So a line delivered many times
over costs one row until its copies are expanded again, and that expansion is
split into bounded chunks spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import is_cancelled_any, is_cancelled_strict, lag_hours
from basketry.functions.formatting import ratio
from basketry.functions.ranking import sum_before
from basketry.schema import (
    CANCEL_MARKER,
    DEDUP_KEYS,
    DEDUP_ORDER,
    LOADED_AT,
    PLACEHOLDER_CUSTOMER,
    RAW_COLUMNS,
    SOURCE_COLUMNS,
)

# Copies of one line expanded by one task at most; larger groups are split.
EXPAND_CHUNK = 1_000_000


def row_count(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count(F.lit(1)).alias("total_records"))


def null_rows(raw: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """One row per (line, NULL column) with the column's name first."""
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return raw.select(F.explode(names).alias("null_column"), *raw.columns)


def sentinel_rows(raw: DataFrame, column: str = "customer_no", value: str = PLACEHOLDER_CUSTOMER) -> DataFrame:
    """Lines whose `column` equals `value` exactly."""
    return raw.filter(F.col(column) == F.lit(value))


def cancelled_strict(raw: DataFrame, marker: str = CANCEL_MARKER) -> DataFrame:
    """Lines with the marker in the number and quantity <= 0."""
    return raw.filter(is_cancelled_strict(marker))


def cancelled_any(raw: DataFrame, marker: str = CANCEL_MARKER) -> DataFrame:
    """Lines with the marker in the number or quantity <= 0."""
    return raw.filter(is_cancelled_any(marker))


def date_range(raw: DataFrame) -> DataFrame:
    return raw.agg(F.min("transaction_date").alias("min_date"), F.max("transaction_date").alias("max_date"))


def value_minimums(raw: DataFrame) -> DataFrame:
    return raw.agg(F.min("price").alias("min_price"), F.min("quantity").alias("min_quantity"))


def _expand(counted: DataFrame, first: str, count: str) -> DataFrame:
    """Repeat each row `count` times with positions first .. first + count - 1.

    Rows with at most EXPAND_CHUNK copies expand where they are. Larger counts
    are cut into chunks of EXPAND_CHUNK positions, and the chunk rows (one row
    each, so tiny) are spread over all shuffle partitions by an explicit-count
    repartition before they expand, so one line copied a huge number of times
    is expanded by many tasks.
    """
    in_place = counted.filter(F.col(count) <= EXPAND_CHUNK).withColumn(
        "_position", F.explode(F.sequence(F.col(first), F.col(first) + F.col(count) - 1))
    )
    chunked = counted.filter(F.col(count) > EXPAND_CHUNK).withColumn(
        "_chunk",
        F.explode(F.sequence(F.lit(0), F.floor((F.col(count) - 1) / F.lit(EXPAND_CHUNK)).cast("long"))),
    )
    chunked = chunked.withColumn("_from", F.col(first) + F.col("_chunk") * EXPAND_CHUNK).withColumn(
        "_to",
        F.least(F.col("_from") + EXPAND_CHUNK - 1, F.col(first) + F.col(count) - 1),
    )
    partitions = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = (
        chunked.repartition(partitions, F.col("_chunk"), *[F.col(c) for c in DEDUP_KEYS])
        .withColumn("_position", F.explode(F.sequence("_from", "_to")))
        .drop("_chunk", "_from", "_to")
    )
    return in_place.unionByName(spread)


def duplicate_rows(
    raw: DataFrame,
    keys: Sequence[str] = DEDUP_KEYS,
    order: Sequence[str] = DEDUP_ORDER,
) -> DataFrame:
    """Every line after the first of its key group, with its position (2, 3, ...)
    in the dedup order; NULL keys group like values.

    Only lines of keys that occur twice or more are ordered. Identical ones are
    first counted (a partial aggregate), the running count is taken over distinct
    line versions in ranges, so that a key with very many lines is spread over
    tasks, and each version is expanded back to its copies with consecutive
    positions.
    """
    repeated = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    of_key = repeated.select(*[F.col(k).alias(f"_repeated_{k}") for k in keys])
    lines = raw.join(of_key, [F.col(k).eqNullSafe(F.col(f"_repeated_{k}")) for k in keys], "left_semi")
    versions = lines.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    tie_order = [F.col(c).asc_nulls_first() for c in order] + [
        F.col(c).asc_nulls_first() for c in raw.columns if c not in order and c not in keys
    ]
    placed = sum_before(versions, keys, tie_order, "_copies", "_before").withColumn("_first", F.col("_before") + 1).drop("_before")
    repeats = placed.filter((F.col("_first") + F.col("_copies") - 1) >= 2)
    expanded = _expand(repeats, "_first", "_copies").filter(F.col("_position") >= 2)
    return expanded.select(*raw.columns, F.col("_position").cast("int").alias("duplicate_flag"))


def data_quality_audit(raw: DataFrame) -> DataFrame:
    """One-row audit: size, NULLs per column, placeholder customers, ranges,
    cancellations and the surplus of repeated (transaction, product, quantity)."""
    groups = raw.groupBy(*DEDUP_KEYS).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("quantity") > 0).alias("_positive"),
    )
    surplus = groups.agg(
        (F.sum("_rows") - F.count(F.lit(1))).cast("long").alias("all"),
        (F.sum("_positive") - F.count_if(F.col("_positive") > 0)).cast("long").alias("positive"),
    )
    surplus_all = surplus.select(F.coalesce("all", F.lit(0))).scalar()
    surplus_positive = surplus.select(F.coalesce("positive", F.lit(0))).scalar()
    return raw.agg(
        F.count(F.lit(1)).alias("total_records"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in SOURCE_COLUMNS],
        F.count_if(F.col("customer_no") == F.lit(PLACEHOLDER_CUSTOMER)).alias("placeholder_customers"),
        F.min("transaction_date").alias("min_date"),
        F.max("transaction_date").alias("max_date"),
        F.min("price").alias("min_price"),
        F.min("quantity").alias("min_quantity"),
        F.count_if(is_cancelled_strict()).alias("cancelled_strict"),
        F.count_if(is_cancelled_any()).alias("cancelled_any"),
        F.count_if(F.col("quantity") > 0).alias("positive_lines"),
    ).select(
        "total_records",
        *[f"null_{c}" for c in SOURCE_COLUMNS],
        "placeholder_customers",
        "min_date",
        "max_date",
        "min_price",
        "min_quantity",
        "cancelled_strict",
        "cancelled_any",
        surplus_all.alias("duplicate_surplus"),
        "positive_lines",
        surplus_positive.alias("duplicate_surplus_positive"),
    )


def unknown_products(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Codes on lines that the catalogue lacks, with how they are used.

    The anti-join's strategy is left to Spark's size estimate: a small
    catalogue is broadcast, a large one shuffle-joined.
    """
    codes = products.select("product_no")
    unknown = raw.filter(F.col("product_no").isNotNull()).join(codes, "product_no", "left_anti")
    return unknown.groupBy("product_no").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("transaction_no").alias("transaction_count"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.sum("quantity").cast("long").alias("total_quantity"),
    )


def product_name_conflicts(raw: DataFrame) -> DataFrame:
    """Codes typed under two or more distinct names, with the names sorted."""
    names = (
        raw.filter(F.col("product_no").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("product_no", "product_name")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    return (
        names.groupBy("product_no")
        .agg(
            F.count(F.lit(1)).alias("name_count"),
            F.array_sort(F.collect_list("product_name")).alias("names"),
            F.sum("_lines").alias("line_count"),
        )
        .filter(F.col("name_count") >= 2)
    )


def country_normal_form(c) -> F.Column:
    """White space trimmed at both ends, inner runs of spaces made one, lower case."""
    return F.lower(F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), " +", " "))


def country_name_variants(raw: DataFrame) -> DataFrame:
    """Normal forms shared by two or more raw country values."""
    values = (
        raw.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("_lines"))
        .withColumn("normal_form", country_normal_form(F.col("country")))
    )
    return (
        values.groupBy("normal_form")
        .agg(
            F.count(F.lit(1)).alias("variant_count"),
            F.array_sort(F.collect_list("country")).alias("variants"),
            F.sum("_lines").alias("line_count"),
        )
        .filter(F.col("variant_count") >= 2)
    )


def late_arrivals(raw: DataFrame, max_lag_days: float = 2) -> DataFrame:
    """Per transaction month: lines, lines loaded more than `max_lag_days` after
    00:00 UTC of their date, their share and the largest lag in hours."""
    lines = raw.filter(F.col("transaction_date").isNotNull()).withColumn(
        "_lag", lag_hours(LOADED_AT, "transaction_date")
    )
    months = lines.groupBy(F.date_format("transaction_date", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("_lag") > F.lit(float(max_lag_days) * 24.0)).alias("late_lines"),
        F.max("_lag").alias("max_lag_hours"),
    )
    return months.select(
        "year_month", "total_lines", "late_lines", ratio("late_lines", "total_lines").alias("late_share"), "max_lag_hours"
    )


# Validation checks in the order they are applied; the first failure is the reason.
NULL_CHECKS = tuple((c, f"null_{c}") for c in SOURCE_COLUMNS)
PLACEHOLDER_REASON = "placeholder_customer"
UNKNOWN_PRODUCT_REASON = "unknown_product"


def invalid_reason(products: DataFrame | None = None, known_flag: str = "_known") -> F.Column:
    """The first failed check of a line, or NULL when it passes all of them."""
    reason = F.lit(None).cast("string")
    checks: list[tuple[F.Column, str]] = [(F.col(c).isNull(), r) for c, r in NULL_CHECKS]
    checks.append((F.col("customer_no") == F.lit(PLACEHOLDER_CUSTOMER), PLACEHOLDER_REASON))
    if products is not None:
        checks.append((F.col(known_flag).isNull(), UNKNOWN_PRODUCT_REASON))
    for test, name in reversed(checks):
        reason = F.when(test, F.lit(name)).otherwise(reason)
    return reason


def tag_invalid_lines(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with `reason`, the first check they fail, NULL for valid lines."""
    known = products.select("product_no", F.lit(True).alias("_known"))
    tagged = raw.join(known, "product_no", "left")
    return tagged.select(*raw.columns, invalid_reason(products).alias("reason"))


__all__ = [
    "RAW_COLUMNS",
    "cancelled_any",
    "cancelled_strict",
    "country_name_variants",
    "data_quality_audit",
    "date_range",
    "duplicate_rows",
    "late_arrivals",
    "null_rows",
    "product_name_conflicts",
    "row_count",
    "sentinel_rows",
    "tag_invalid_lines",
    "unknown_products",
    "value_minimums",
]

"""How reported revenue changes as late lines arrive.

A month's revenue is reported on the first day of each later month, from the
lines that had arrived by then. Cleaning all known lines anew for every report
would cost as many passes as there are reports. Instead, each order line's key
is followed through time: when a line arrives that replaces the one kept so far,
the old amount leaves its month and the new one enters its own. The sums of
these changes are small, and their running totals are the reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import year_month
from basketry.operators.cleaning import drop_cancellations, restrict_scope
from basketry.schema import DEDUP_KEYS, DEDUP_ORDER, DEFAULT_BEFORE, DEFAULT_COUNTRY, LOADED_AT, MONEY

_DAY_MICROS = 86_400_000_000


def first_report_after(loaded_at: Column) -> Column:
    """The first day of the next month in UTC, when a line that arrived at `loaded_at` is first reported."""
    micros = F.unix_micros(loaded_at)
    days = ((micros - F.pmod(micros, F.lit(_DAY_MICROS))) / _DAY_MICROS).cast("int")
    return F.add_months(F.trunc(F.date_from_unix_date(days), "month"), 1)


def revenue_changes(lines: DataFrame, before: str | None = DEFAULT_BEFORE, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """Amount and number of clean lines that each month gained or lost on each report date."""
    # Like deduplication: the first line in this order is kept, NULLs first.
    line = F.struct(*DEDUP_ORDER)
    arrived = (
        lines.transform(drop_cancellations)
        .groupBy(*DEDUP_KEYS, first_report_after(F.col(LOADED_AT)).alias("reported_on"))
        .agg(F.min(line).alias("line"))
    )
    in_time = Window.partitionBy(*DEDUP_KEYS).orderBy("reported_on")
    kept = arrived.withColumn("kept", F.min("line").over(in_time)).withColumn("old", F.lag("kept").over(in_time))
    entry = lambda line, sign: F.struct(F.col(line).alias("line"), F.lit(sign).alias("sign"))
    moves = (
        kept.where(~F.col("kept").eqNullSafe(F.col("old")))
        .select("quantity", "reported_on", F.explode(F.array(entry("kept", 1), entry("old", -1))).alias("move"))
        .where("move.line is not null")
        .select("quantity", "reported_on", "move.sign", "move.line.*")
        .transform(restrict_scope, before, country)
    )
    amount = F.coalesce(F.col("price") * F.col("quantity"), F.lit(0)) * F.col("sign")
    return moves.groupBy(year_month("transaction_date").alias("year_month"), "reported_on").agg(
        F.sum(amount).cast(MONEY).alias("amount"), F.sum("sign").alias("lines")
    )


def revenue_restatements(lines: DataFrame, before: str | None = DEFAULT_BEFORE, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """Each month's revenue as reported on the first day of every later month.

    `lines` are raw lines of all deliveries. The last report is the first one
    after the latest arrival. `completeness` compares a report with the last one
    of the same month, and can exceed 1, as later lines may replace known ones.
    A month without clean lines on a report date has no row for it.
    """
    last = lines.agg(first_report_after(F.max(LOADED_AT)).alias("last"))
    changes = revenue_changes(lines, before, country)
    closed = F.add_months(F.to_date("year_month", "yyyy-MM"), 1)
    # One row for each month and report date, so all windows below are small.
    grid = (
        changes.select("year_month")
        .distinct()
        .join(F.broadcast(last), F.col("last") >= closed)
        .select("year_month", F.explode(F.sequence(closed, "last", F.expr("interval 1 month"))).alias("reported_on"))
    )
    # What changed while the month was still open belongs to its first report.
    dated = changes.withColumn("reported_on", F.greatest("reported_on", closed))
    summed = dated.groupBy("year_month", "reported_on").agg(F.sum("amount").alias("amount"), F.sum("lines").alias("lines"))
    month = Window.partitionBy("year_month")
    in_time = month.orderBy("reported_on")
    reports = (
        grid.join(summed, ["year_month", "reported_on"], "left")
        .withColumn("revenue", F.coalesce(F.sum("amount").over(in_time), F.lit(0)).cast(MONEY))
        .withColumn("known_lines", F.sum("lines").over(in_time))
        .withColumn("final", F.last(F.when(F.col("known_lines") > 0, F.col("revenue"))).over(in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .where("known_lines > 0")
    )
    share = F.when(F.col("final") != 0, F.col("revenue").cast("double") / F.col("final").cast("double"))
    return reports.select(
        "year_month",
        "reported_on",
        "revenue",
        (F.col("revenue") - F.lag("revenue").over(in_time)).cast(MONEY).alias("revenue_change"),
        share.alias("completeness"),
    )

"""Customer cohorts by month of first purchase, and their retention.

Everything starts from one row per (customer, month) with the month's amount.
A customer's cohort is the smallest of their months ('yyyy-MM' sorts like the
dates it comes from), found with a window partitioned by customer over those
month rows, so no second pass or join over the lines is needed, and even the
largest customer contributes only one row per month to the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import month_index
from basketry.functions.formatting import percent_text, ratio
from basketry.schema import MONEY


def customer_active_months(sales: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs; a NULL customer is a customer of its own."""
    return sales.select("customer_no", "year_month").distinct()


def first_purchase_month(sales: DataFrame) -> DataFrame:
    """Each customer's earliest clean date and its month; NULL is one customer."""
    return (
        sales.groupBy("customer_no")
        .agg(F.min("transaction_date").alias("first_purchase_date"))
        .withColumn("first_purchase_month", F.date_format("first_purchase_date", "yyyy-MM"))
    )


def _cohort_months(sales: DataFrame) -> DataFrame:
    """(customer, year_month, revenue, opening_period) for known customers."""
    months = (
        sales.filter(F.col("customer_no").isNotNull())
        .groupBy("customer_no", "year_month")
        .agg(F.sum("amount").alias("_revenue"))
    )
    return months.withColumn(
        "opening_period", F.min("year_month").over(Window.partitionBy("customer_no"))
    )


def cohort_activity(sales: DataFrame) -> DataFrame:
    """Distinct active customers per cohort and month, before dividing by cohort size."""
    return (
        _cohort_months(sales)
        .groupBy("opening_period", F.col("year_month").alias("retention_month"))
        .agg(F.count(F.lit(1)).alias("retained_customers"))
    )


def cohort_sizes(sales: DataFrame) -> DataFrame:
    """Customers per cohort."""
    return (
        _cohort_months(sales)
        .filter(F.col("year_month") == F.col("opening_period"))
        .groupBy("opening_period")
        .agg(F.count(F.lit(1)).alias("opening_customers"))
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Share of each cohort active in each later month; a cohort's own month is 1
    and a gap month has no row, so retention can rise again."""
    months = _cohort_months(sales)
    w = Window.partitionBy("opening_period")
    cells = months.groupBy("opening_period", F.col("year_month").alias("retention_month")).agg(
        F.count(F.lit(1)).alias("retained_customers")
    )
    # The cohort's own month holds every cohort customer, so its count is the size.
    sized = cells.withColumn(
        "opening_customers",
        F.max(F.when(F.col("retention_month") == F.col("opening_period"), F.col("retained_customers"))).over(w),
    )
    return sized.select(
        "opening_period",
        "retention_month",
        "opening_customers",
        "retained_customers",
        ratio("retained_customers", "opening_customers").alias("retention_rate"),
        percent_text("retained_customers", "opening_customers").alias("retention_rate_text"),
    )


def cohort_retention_weekly(sales: DataFrame) -> DataFrame:
    """The retention report by week: cohorts by the week of first purchase, weeks named by their Monday."""
    weeks = sales.withColumn("year_month", F.trunc("transaction_date", "week"))
    return cohort_retention(weeks).withColumnsRenamed({"opening_period": "opening_week", "retention_month": "retention_week"})


def cohort_revenue(sales: DataFrame) -> DataFrame:
    """Revenue of each cohort in each month, in total and per cohort customer."""
    months = _cohort_months(sales)
    cells = months.groupBy("opening_period", "year_month").agg(
        F.sum("_revenue").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("active_customers"),
    )
    sized = cells.withColumn(
        "opening_customers",
        F.max(F.when(F.col("year_month") == F.col("opening_period"), F.col("active_customers"))).over(
            Window.partitionBy("opening_period")
        ),
    )
    return sized.select(
        "opening_period",
        "year_month",
        (month_index("year_month") - month_index("opening_period")).cast("int").alias("months_since_opening"),
        "opening_customers",
        "active_customers",
        "revenue",
        ratio("revenue", "opening_customers").alias("revenue_per_opening_customer"),
    )


def customer_cumulative_spend(sales: DataFrame) -> DataFrame:
    """Each customer's spend per active month with the running total and month count."""
    months = (
        sales.filter(F.col("customer_no").isNotNull())
        .groupBy("customer_no", "year_month")
        .agg(F.sum("amount").alias("month_revenue"))
    )
    to_date = Window.partitionBy("customer_no").orderBy("year_month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return months.select(
        "customer_no",
        "year_month",
        "month_revenue",
        F.sum("month_revenue").over(to_date).cast(MONEY).alias("cumulative_revenue"),
        F.count(F.lit(1)).over(to_date).alias("active_months_to_date"),
    )


def monthly_revenue_bridge(sales: DataFrame) -> DataFrame:
    """From each month's revenue to the next: what new, returning, growing, shrinking and lost customers add.

    The previous month is the nearest earlier one with sales. A customer is new
    in their first month, reactivated if they were active before but not in the
    previous month, and lost to the month that follows one they bought in if
    they don't buy in it. Parts that lower revenue are negative, so that the
    previous revenue and all parts add up to the month's revenue. NULL amounts
    count as 0; a NULL customer is one customer.

    Each customer's months are compared with their own neighbours, so nobody is
    joined to anybody, and the largest customer has one row for each month.
    """
    spend = sales.groupBy("customer_no", "year_month").agg(F.sum(F.coalesce("amount", F.lit(0))).cast(MONEY).alias("spend"))
    in_order = Window.orderBy("year_month")
    # One row for each calendar month with sales.
    months = spend.groupBy("year_month").agg(F.sum("spend").cast(MONEY).alias("revenue"))
    months = months.withColumns(
        {
            "previous": F.lag("year_month").over(in_order),
            "next": F.lead("year_month").over(in_order),
            "previous_revenue": F.coalesce(F.lag("revenue").over(in_order), F.lit(0)).cast(MONEY),
        }
    )
    own = Window.partitionBy("customer_no").orderBy("year_month")
    states = spend.select(
        "*",
        F.lag(F.struct("year_month", "spend")).over(own).alias("before"),
        F.lead("year_month").over(own).alias("after"),
    ).join(months.select("year_month", "previous", "next"), "year_month")
    stayed = F.col("before.year_month").eqNullSafe(F.col("previous")) & F.col("before").isNotNull()
    change = F.when(stayed, F.col("spend") - F.col("before.spend")).otherwise(F.col("spend"))
    part = (
        F.when(F.col("before").isNull(), "new_revenue")
        .when(~stayed, "reactivated_revenue")
        .when(change > 0, "expansion")
        .otherwise("contraction")
    )
    lost = F.when(~F.col("after").eqNullSafe(F.col("next")), -F.col("spend"))
    move = lambda month, name, value: F.struct(F.col(month).alias("year_month"), name.alias("part"), value.cast(MONEY).alias("value"))
    moves = states.select(
        F.inline(F.array(move("year_month", part, change), move("next", F.lit("lost_revenue"), lost)))
    )
    parts = ("new_revenue", "reactivated_revenue", "expansion", "contraction", "lost_revenue")
    sums = moves.groupBy("year_month").agg(*[F.sum(F.when(F.col("part") == p, F.col("value"))).alias(p) for p in parts])
    return months.join(sums, "year_month").select(
        "year_month", "previous_revenue", *[F.coalesce(p, F.lit(0)).cast(MONEY).alias(p) for p in parts], "revenue"
    )

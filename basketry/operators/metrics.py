"""Order and customer metrics of the clean sales.

A purchase has three grains, and each metric uses the one it is defined on:
a distinct transaction number (order value), a (customer, transaction) pair
(repeat customers) and a (customer, transaction, date) triple (intervals,
RFM). They differ when a transaction spans two dates or two customers.

Every metric first collapses lines to purchases with a partial aggregate, so
the shuffles carry purchases, not lines, and a customer with a tenth of all
lines arrives at its reducer already reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.formatting import percent_text, ratio
from basketry.schema import MONEY


def purchase_history(sales: DataFrame) -> DataFrame:
    """One row per (customer, transaction, date), NULLs as values, with its lines and amount."""
    return sales.groupBy("customer_no", "transaction_no", "transaction_date").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("amount").alias("purchase_amount"),
    )


def transaction_totals(sales: DataFrame) -> DataFrame:
    """Value and line count of each (transaction, date, customer) purchase."""
    return sales.groupBy("transaction_no", "transaction_date", "customer_no").agg(
        F.sum("amount").alias("transaction_amount"),
        F.count(F.lit(1)).alias("line_count"),
    )


def repeat_customers(sales: DataFrame, min_purchases: int = 2) -> DataFrame:
    """Customers (NULL is one) with at least `min_purchases` distinct transaction numbers."""
    return (
        sales.filter(F.col("transaction_no").isNotNull())
        .select("customer_no", "transaction_no")
        .distinct()
        .groupBy("customer_no")
        .agg(F.count(F.lit(1)).alias("number_of_purchases"))
        .filter(F.col("number_of_purchases") >= min_purchases)
    )


def customer_purchase_intervals(sales: DataFrame) -> DataFrame:
    """Average days between purchases of each customer with two or more purchases.

    A purchase is a distinct (customer, transaction, date); the rate is the span
    from first to last purchase over (purchases - 1), so two purchases on one
    day give 0.
    """
    purchases = sales.select("customer_no", "transaction_no", "transaction_date").distinct()
    per_customer = purchases.groupBy("customer_no").agg(
        F.min("transaction_date").alias("_first"),
        F.max("transaction_date").alias("_last"),
        F.count(F.lit(1)).alias("number_of_purchases"),
    )
    return per_customer.filter(F.col("number_of_purchases") >= 2).select(
        "customer_no",
        F.datediff("_last", "_first").alias("total_days_between_purchases"),
        "number_of_purchases",
        (
            F.datediff("_last", "_first").cast("double") / (F.col("number_of_purchases") - 1).cast("double")
        ).alias("average_purchase_rate"),
    )


def average_order_value(sales: DataFrame) -> DataFrame:
    """Total revenue, distinct transactions and revenue per transaction, one row."""
    totals = sales.agg(
        F.sum("amount").alias("total_revenue"),
        F.countDistinct("transaction_no").alias("total_transactions"),
    )
    return totals.withColumn("average_order_value", ratio("total_revenue", "total_transactions"))


def purchase_frequency(sales: DataFrame) -> DataFrame:
    """Distinct transactions per distinct customer, one row: truncated to a whole
    number as the shop reports it, with the exact ratio beside it."""
    totals = sales.agg(
        F.countDistinct("transaction_no").alias("total_transactions"),
        F.countDistinct("customer_no").alias("total_customers"),
    )
    t, c = F.col("total_transactions"), F.col("total_customers")
    return totals.select(
        "total_transactions",
        "total_customers",
        F.floor(F.try_divide(t, c)).cast("long").alias("purchase_frequency"),
        ratio(t, c).alias("purchase_frequency_exact"),
    )


def repeat_purchase_rate(sales: DataFrame) -> DataFrame:
    """Share of identified customers with more than one distinct transaction, one row."""
    per_customer = sales.groupBy("customer_no").agg(F.countDistinct("transaction_no").alias("_numbers"))
    totals = per_customer.agg(
        F.count_if(F.col("customer_no").isNotNull() & (F.col("_numbers") > 1)).alias("repeat_customers"),
        F.count("customer_no").alias("total_customers"),
    )
    r, c = F.col("repeat_customers"), F.col("total_customers")
    return totals.select(
        "repeat_customers",
        "total_customers",
        ratio(r, c).alias("repeat_purchase_rate"),
        percent_text(r, c).alias("repeat_purchase_rate_text"),
    )


def average_days_between_purchases(sales: DataFrame) -> DataFrame:
    """Unweighted mean over repeat customers of their average days between purchases, one row."""
    return customer_purchase_intervals(sales).agg(
        F.avg("average_purchase_rate").alias("average_days_between_purchases")
    )


def sales_kpi_report(sales: DataFrame) -> DataFrame:
    """Headline metrics in one row: revenue, order value, purchase frequency,
    repeat purchase rate and average days between purchases.

    Purchase frequency is truncated to a whole number, as the shop reports it,
    with the exact ratio beside it. Divisions by zero give NULL. Every measure
    is derived from one table of purchases, so the lines are shuffled once.
    """
    purchases = (
        sales.groupBy("customer_no", "transaction_no", "transaction_date")
        .agg(F.sum("amount").alias("_amount"))
        .checkpoint()
    )
    totals = purchases.agg(
        F.sum("_amount").cast(MONEY).alias("total_revenue"),
        F.countDistinct("transaction_no").alias("_transactions"),
        F.countDistinct("customer_no").alias("_customers"),
    )
    per_customer = purchases.groupBy("customer_no").agg(
        F.countDistinct("transaction_no").alias("_numbers"),
        F.count(F.lit(1)).alias("_purchases"),
        F.min("transaction_date").alias("_first"),
        F.max("transaction_date").alias("_last"),
    )
    rhythm = per_customer.agg(
        F.count_if(F.col("customer_no").isNotNull() & (F.col("_numbers") > 1)).alias("_repeaters"),
        F.avg(
            F.when(
                F.col("_purchases") >= 2,
                F.datediff("_last", "_first").cast("double") / (F.col("_purchases") - 1).cast("double"),
            )
        ).alias("_mean_days"),
    )
    repeaters = rhythm.select("_repeaters").scalar()
    mean_days = rhythm.select("_mean_days").scalar()
    t, c = F.col("_transactions"), F.col("_customers")
    return totals.select(
        "total_revenue",
        t.alias("total_transactions"),
        c.alias("total_customers"),
        ratio("total_revenue", t).alias("average_order_value"),
        F.floor(F.try_divide(t, c)).cast("long").alias("purchase_frequency"),
        ratio(t, c).alias("purchase_frequency_exact"),
        repeaters.alias("repeat_customers"),
        ratio(repeaters, c).alias("repeat_purchase_rate"),
        percent_text(repeaters, c).alias("repeat_purchase_rate_text"),
        mean_days.alias("average_days_between_purchases"),
    )

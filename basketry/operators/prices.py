"""Price history of products, told from the prices on their sales.

The order system keeps no list of past prices. A line's price may be a discount
for one order, so the price that most lines of a month carry counts as that
month's usual price, and only a change of it as a new price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.schema import MONEY


def product_price_history(sales: DataFrame) -> DataFrame:
    """One row for each product and period in which its usual price stayed the same.

    Of prices that equally many lines of a month carry, the highest is the usual
    one. Months without sales don't end a period. Lines below the usual price
    count as discounted, with the money given up on them. Lines without a
    product or a price are left out.

    Lines are first counted by product, month and price, so all later steps work
    on these counts, and the windows share one shuffle by product.
    """
    prices = (
        sales.where(F.col("product_no").isNotNull() & F.col("price").isNotNull())
        .groupBy("product_no", "year_month", "price")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
        .repartition("product_no")
    )
    usual = F.max(F.struct("lines", "price")).over(Window.partitionBy("product_no", "year_month"))["price"]
    below = F.col("price") < F.col("usual_price")
    months = (
        prices.withColumn("usual_price", usual)
        .groupBy("product_no", "year_month", "usual_price")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("lines").alias("line_count"),
            F.sum(F.when(below, F.col("lines")).otherwise(0)).alias("discounted_lines"),
            F.sum(F.when(below, (F.col("usual_price") - F.col("price")) * F.col("units")).otherwise(0)).alias("discount_value"),
        )
    )
    by_month = Window.partitionBy("product_no").orderBy("year_month")
    changed = ~F.col("usual_price").eqNullSafe(F.lag("usual_price").over(by_month))
    periods = (
        months.withColumn("changed", changed.cast("int"))
        .withColumn("period_no", F.sum("changed").over(by_month).cast("int"))
        .groupBy("product_no", "period_no", "usual_price")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("line_count").alias("line_count"),
            F.sum("discounted_lines").alias("discounted_lines"),
            F.sum("discount_value").cast(MONEY).alias("discount_value"),
        )
    )
    previous = F.lag("usual_price").over(Window.partitionBy("product_no").orderBy("period_no"))
    return periods.withColumn("previous_price", previous).select(
        "product_no",
        "period_no",
        "usual_price",
        "previous_price",
        "first_date",
        "last_date",
        "line_count",
        "discounted_lines",
        "discount_value",
    )

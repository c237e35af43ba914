"""How many units of each product to stock for the next weeks.

A product alone has too few sales to tell how far they can rise, so products of
like size are taken together. Past periods of the same length show how sales
compared with the mean of the periods before them. From these ratios each size
class learns the factor on the mean that sales exceed only with the given chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Past periods whose mean describes a product, and earlier periods that the factors are learned from.
MEAN_PERIODS = 6
LEARNED_PERIODS = 3


def _size_class(mean: Column) -> Column:
    return F.floor(F.log2(mean))


def product_stock_forecast(sales: DataFrame, as_of: str | None = None, days: int = 28, chance: float = 0.1) -> DataFrame:
    """Units to stock of each product, so that the sales of the next `days` exceed them with `chance`.

    `as_of` is the last day known to the forecast, by default `days` before the
    latest sale. `recent_units` are those of the period that ends with it, and
    `sold_units` those of the period after it, for comparison; they play no part
    in the forecast. Products first sold after `as_of` are left out.
    """
    sold = sales.where(F.col("product_no").isNotNull())
    today = F.lit(as_of).cast("date") if as_of else sold.agg(F.date_sub(F.max("transaction_date"), days)).scalar()
    # Period 0 ends with as_of, higher ones lie before it, and -1 comes after it.
    period = F.floor(F.datediff(today, "transaction_date") / days)
    periods = range(-1, MEAN_PERIODS + LEARNED_PERIODS)
    units = lambda i: F.coalesce(F.sum(F.when(F.col("period") == i, F.col("quantity"))), F.lit(0)).alias(f"units_{i}")
    products = (
        sold.withColumn("period", period)
        .groupBy("product_no")
        .agg(F.max("period").alias("oldest"), *map(units, periods))
        .where("oldest >= 0")
        .checkpoint()  # one row for each product, read for the factors and for the result
    )
    # Half a unit more, so that a product without recent sales has a size too.
    mean = lambda start: (sum((F.col(f"units_{i}") for i in range(start, start + MEAN_PERIODS)), F.lit(0.5))) / MEAN_PERIODS
    past = [F.struct(F.col(f"units_{i}").alias("units"), mean(i + 1).alias("mean")) for i in range(LEARNED_PERIODS)]
    ratios = products.select(F.inline(F.array(*past))).select(
        _size_class(F.col("mean")).alias("size"),
        F.round(F.col("units") / F.col("mean"), 2).alias("ratio"),
        F.ceil(F.col("mean") * 2 * MEAN_PERIODS).alias("weight"),
    )
    # An error in the factor costs in proportion to the mean, hence the weights. There are few sizes.
    factors = ratios.groupBy("size").agg(F.percentile("ratio", 1 - chance, F.col("weight")).alias("factor"))
    overall = ratios.agg(F.percentile("ratio", 1 - chance, F.col("weight"))).scalar()
    sized = products.withColumn("mean", mean(0)).withColumn("size", _size_class(F.col("mean")))
    return sized.join(F.broadcast(factors), "size", "left").select(
        "product_no",
        F.col("units_0").alias("recent_units"),
        (F.col("mean") * F.coalesce("factor", overall)).alias("stock_units"),
        F.col("units_-1").alias("sold_units"),
    )

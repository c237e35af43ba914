"""Missing values of raw lines, filled where other lines or the catalogue leave no doubt.

Only lines that lack a value are joined to the evidence; all others pass
unchanged and are never shuffled. The evidence is one row for each transaction
or product, found by partial aggregation, so a key with very many lines costs
little. Filled values never serve as evidence themselves.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.schema import RAW_COLUMNS

#: Columns that all lines of a transaction share.
OF_TRANSACTION = ("transaction_date", "customer_no", "country")
#: Columns that can be filled, in table order.
REPAIRABLE = ("transaction_date", "product_no", "product_name", "customer_no", "country")
REPAIRED = "repaired_columns"


def _only_value(column: str) -> Column:
    """The one distinct value of a group's non-NULL values, else NULL."""
    return F.when(F.min(column) == F.max(column), F.min(column))


def repair_missing_values(lines: DataFrame, products: DataFrame) -> DataFrame:
    """All raw lines, with missing values filled and the names of the filled columns.

    * transaction_date, customer_no, country: the one value on the other lines of the transaction;
    * product_no: that of the one catalogue product with the line's name;
    * product_name: the catalogue's, else the one name on other lines of the product.

    A value for which the evidence is missing or disagrees stays NULL.
    """
    lines = lines.select(*RAW_COLUMNS)
    lacking = reduce(or_, (F.col(c).isNull() for c in REPAIRABLE))
    whole = lines.where(~lacking).withColumn(REPAIRED, F.array().cast("array<string>"))

    of_transaction = (
        lines.where(F.col("transaction_no").isNotNull())
        .groupBy("transaction_no")
        .agg(*(_only_value(c).alias(f"found_{c}") for c in OF_TRANSACTION))
    )
    of_name = (
        products.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("products"), F.first("product_no").alias("found_product_no"))
        .where("products = 1")
        .drop("products")
    )
    typed = lines.where(F.col("product_no").isNotNull()).groupBy("product_no").agg(_only_value("product_name").alias("typed_name"))
    listed = products.select("product_no", F.col("product_name").alias("listed_name"))
    of_product = typed.join(listed, "product_no", "full").select(
        "product_no", F.coalesce("listed_name", "typed_name").alias("found_product_name")
    )

    found = (
        lines.where(lacking)
        .join(of_transaction, "transaction_no", "left")
        .join(of_name, "product_name", "left")
        .join(of_product, "product_no", "left")
    )
    filled = [F.when(F.col(c).isNull() & F.col(f"found_{c}").isNotNull(), F.lit(c)) for c in REPAIRABLE]
    value = lambda c: F.coalesce(c, f"found_{c}").alias(c) if c in REPAIRABLE else F.col(c)
    repaired = found.select(*map(value, RAW_COLUMNS), F.array_compact(F.array(*filled)).alias(REPAIRED))
    return whole.unionByName(repaired)


def repair_report(repaired: DataFrame) -> DataFrame:
    """For each raw column, how many values were `filled` and how many are still missing (`remaining`)."""
    counts = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count_if(F.array_contains(REPAIRED, c)).alias("filled"),
            F.count_if(F.col(c).isNull()).alias("remaining"),
        )
        for c in RAW_COLUMNS
    ]
    return repaired.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))

"""Returned and cancelled lines: how much each customer returns, and which sale each cancellation reverses.

A cancellation names no sale, so the best fitting one is looked up: same
customer and product, dated no later, and with enough units. Listing all sales
of a customer and product beside each cancellation would give very many pairs
for a large account, so no such pairs are made:

1. sales are collapsed to one row per customer, product, day and quantity, and
   only those of customers and products with a cancellation are kept;
2. "at least u units" is turned into equal keys. A quantity q exceeds u exactly
   if, at one binary digit, q has 1 and u has 0 while all higher digits agree.
   So a sale stands in one slot for each digit 1 of its quantity, a cancellation
   looks into one slot for each digit 0 of its units, and they share at most one;
3. within a slot, days are read in order and the last sale is carried forward.

A slot has a row for each day at most, however many lines a customer has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import is_cancelled_any, is_cancelled_strict
from basketry.functions.formatting import ratio
from basketry.schema import MONEY

MATCH_COLUMNS = (
    "transaction_no",
    "transaction_date",
    "customer_no",
    "product_no",
    "quantity",
    "matched",
    "sale_transaction_no",
    "sale_date",
    "sale_quantity",
    "days_to_cancellation",
)
#: Slot of the sales with one exact quantity; others have the number of a binary digit.
_EQUAL = -1


def _best_sales(cancelled: DataFrame, sales: DataFrame) -> DataFrame:
    """For each row of `cancelled` (customer_no, product_no, day, units) that some row of `sales`
    (the same with quantity and transaction_no) fits, the best such sale as a struct `sale`."""
    buyer = ["customer_no", "product_no"]
    slots = lambda bits: F.expr(f"explode(concat(array(struct({_EQUAL} as digit, units as leading)), {bits}))")
    sale_slots = "transform(filter(sequence(0, 31), d -> shiftright(units, d) % 2 = 1), d -> struct(d as digit, shiftright(units, d) as leading))"
    cancel_slots = "transform(filter(sequence(0, 31), d -> shiftright(units, d) % 2 = 0), d -> struct(d as digit, shiftright(units, d) + 1 as leading))"

    # Greatest struct: latest day, smallest quantity, greatest number with NULL lowest.
    sale = F.struct("day", (-F.col("units")).alias("less"), "transaction_no")
    offered = (
        sales.groupBy(*buyer, "day", "units")
        .agg(F.max("transaction_no").alias("transaction_no"))
        .join(cancelled.select(*buyer).distinct(), buyer, "left_semi")
        .select(*buyer, "day", sale.alias("sale"), slots(sale_slots).alias("slot"))
        .groupBy(*buyer, "slot", "day")
        .agg(F.max("sale").alias("sale"))
    )
    asked = cancelled.select(*buyer, "day", "units", slots(cancel_slots).alias("slot"))
    # A sale comes before the cancellations of its day, whose units aren't NULL.
    in_order = Window.partitionBy(*buyer, "slot").orderBy("day", F.col("units").asc_nulls_first())
    carried = F.last("sale", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    found = (
        offered.unionByName(asked, allowMissingColumns=True)
        .withColumn("sale", carried)
        .where(F.col("units").isNotNull() & F.col("sale").isNotNull())
    )
    best = F.max(F.struct((F.col("slot.digit") == _EQUAL).alias("equal"), "sale"))["sale"]
    return found.groupBy(*buyer, "day", "units").agg(best.alias("sale"))


def match_cancellations_to_sales(lines: DataFrame) -> DataFrame:
    """Every cancellation among deduplicated `lines` with the sale that it most likely reverses.

    A sale fits if customer and product are the same, it is dated no later, and
    its quantity is at least the cancelled units. One with exactly these units
    is preferred, then the latest, then the smallest, then the one with the
    greatest transaction number. Several cancellations may name one sale. A
    cancellation without a date, customer or product, or without a fitting sale,
    has `matched` false and NULL for the sale's columns.
    """
    units = (-F.col("quantity").cast("long")).alias("units")
    cancellations = lines.where(is_cancelled_strict()).select(*MATCH_COLUMNS[:5], units)
    sales = lines.where(~is_cancelled_any() & (F.col("quantity") > 0))
    keys = ["customer_no", "product_no", "day", "units"]
    day = F.col("transaction_date").alias("day")
    best = _best_sales(
        cancellations.select("customer_no", "product_no", day, "units").dropna().distinct(),
        sales.select("customer_no", "product_no", day, F.col("quantity").cast("long").alias("units"), "transaction_no").dropna(subset=keys),
    )
    matched = cancellations.withColumn("day", F.col("transaction_date")).join(best, keys, "left")
    return matched.withColumns(
        {
            "matched": F.col("sale").isNotNull(),
            "sale_transaction_no": F.col("sale.transaction_no"),
            "sale_date": F.col("sale.day"),
            "sale_quantity": (-F.col("sale.less")).cast("int"),
            "days_to_cancellation": F.datediff("transaction_date", "sale.day"),
        }
    ).select(*MATCH_COLUMNS)


def returns_by_customer(lines: DataFrame) -> DataFrame:
    """Number and value of each customer's purchases and returns among deduplicated `lines`.

    Lines with the cancellation marker or without a positive quantity are
    returns, also where the table lacks the purchase. Lines without customer,
    price or quantity are left out. `returns_outweigh` marks customers who
    returned more than they bought.
    """
    returned = is_cancelled_any()
    value = F.col("price") * F.abs(F.col("quantity").cast("long"))
    total = lambda of: F.coalesce(F.sum(F.when(of, value)), F.lit(0)).cast(MONEY)
    customers = (
        lines.dropna(subset=["customer_no", "price", "quantity"])
        .groupBy("customer_no")
        .agg(
            F.count_if(~returned).alias("purchase_lines"),
            F.count_if(returned).alias("return_lines"),
            total(~returned).alias("purchased_value"),
            total(returned).alias("returned_value"),
        )
    )
    return customers.select(
        "customer_no",
        "purchase_lines",
        "return_lines",
        ratio("return_lines", F.col("purchase_lines") + F.col("return_lines")).alias("return_line_share"),
        "purchased_value",
        "returned_value",
        ratio("returned_value", "purchased_value").alias("return_value_share"),
        (F.col("returned_value") > F.col("purchased_value")).alias("returns_outweigh"),
    )

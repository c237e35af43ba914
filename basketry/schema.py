"""Column names and types of the line tables.

A raw line is one product line of a shop transaction as the order system
exports it. The clean sales table adds three derived columns. Money is kept
as exact decimals end to end; `amount` is `decimal(23,2)` because it is the
product of a `decimal(12,2)` price and an `int` quantity.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight columns the order system exports for every line.
SOURCE_COLUMNS = (
    "transaction_no",
    "transaction_date",
    "product_no",
    "product_name",
    "price",
    "quantity",
    "customer_no",
    "country",
)

# Arrival time of a line in the export; present on delivered files only.
LOADED_AT = "loaded_at"

RAW_COLUMNS = SOURCE_COLUMNS + (LOADED_AT,)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("transaction_no", T.StringType(), True),
        T.StructField("transaction_date", T.DateType(), True),
        T.StructField("product_no", T.StringType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("price", T.DecimalType(12, 2), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("customer_no", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

SOURCE_SCHEMA = T.StructType([f for f in RAW_SCHEMA.fields if f.name != LOADED_AT])

CLEAN_COLUMNS = SOURCE_COLUMNS + ("amount", "year_month", "day_of_week")

CLEAN_SCHEMA = T.StructType(
    list(SOURCE_SCHEMA.fields)
    + [
        T.StructField("amount", T.DecimalType(23, 2), True),
        T.StructField("year_month", T.StringType(), True),
        T.StructField("day_of_week", T.StringType(), True),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_no", T.StringType(), False),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("unit_price", T.DecimalType(12, 2), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("introduced_on", T.DateType(), True),
    ]
)

# A line repeats another when these three values agree.
DEDUP_KEYS = ("transaction_no", "product_no", "quantity")

# Among lines of one key the first in this order (ascending, NULLs first) survives.
DEDUP_ORDER = ("transaction_date", "price", "customer_no", "country", "product_name")

# Reporting defaults: the last, partial month is cut off and one country is reported.
DEFAULT_BEFORE = "2019-12-01"
DEFAULT_COUNTRY = "United Kingdom"

# The customer number of the shop's placeholder account.
PLACEHOLDER_CUSTOMER = "0"

# The letter that marks a cancellation in a transaction number.
CANCEL_MARKER = "C"

#: Sums of money in reports.
MONEY = "decimal(33,2)"

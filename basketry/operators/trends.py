"""Sales over time and across products, countries and categories.

Reports with several distinct counts first collapse lines to purchases
(one row per transaction, customer and date, with its amount), so the
distinct-count rewrite that Spark plans (`Expand`) multiplies purchases rather
than lines. Windows without a partition key run only over per-month or per-day
rows, whose number is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import day_of_week
from basketry.functions.formatting import percent_text, ratio
from basketry.functions.ranking import count_before
from basketry.operators.cleaning import drop_repeats, restrict_scope
from basketry.schema import DEFAULT_BEFORE, DEFAULT_COUNTRY, MONEY

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def _purchases(sales: DataFrame, *keys: str) -> DataFrame:
    """Lines reduced to (keys, transaction, customer) with amount and line count."""
    return sales.groupBy(*keys, "transaction_no", "customer_no").agg(
        F.sum("amount").alias("_amount"),
        F.count(F.lit(1)).alias("_lines"),
    )


def monthly_sales_trend(sales: DataFrame) -> DataFrame:
    """Revenue per month with change from the previous month with sales and a dense
    revenue rank, sorted by month. Empty months have no row and are not filled."""
    months = sales.groupBy("year_month").agg(F.sum("amount").alias("revenue"))
    with_previous = months.withColumn("_previous", F.lag("revenue").over(Window.orderBy("year_month")))
    change = F.col("revenue") - F.col("_previous")
    return with_previous.select(
        "year_month",
        "revenue",
        ratio(change, "_previous").alias("revenue_change"),
        percent_text(change, "_previous", scale=2).alias("revenue_change_text"),
        F.dense_rank().over(Window.orderBy(F.col("revenue").desc_nulls_last())).alias("revenue_rank"),
    ).orderBy("year_month")


def sales_by_weekday(sales: DataFrame) -> DataFrame:
    """Distinct transactions and revenue per day of the week, busiest first."""
    return (
        sales.groupBy("day_of_week")
        .agg(
            F.countDistinct("transaction_no").alias("number_of_transactions"),
            F.sum("amount").alias("revenue"),
        )
        .orderBy(
            F.col("number_of_transactions").desc(),
            F.col("revenue").desc_nulls_last(),
            "day_of_week",
        )
    )


def sales_by_day_of_month(sales: DataFrame) -> DataFrame:
    """Revenue and transactions per day of the month pooled over all months."""
    return (
        sales.groupBy(F.dayofmonth("transaction_date").alias("day_of_month"))
        .agg(
            F.sum("amount").alias("revenue"),
            F.countDistinct("transaction_no").alias("number_of_transactions"),
        )
        .orderBy(
            F.col("revenue").desc_nulls_last(),
            F.col("number_of_transactions").desc(),
            "day_of_month",
        )
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Revenue, transactions, customers and lines of every day with sales."""
    purchases = _purchases(sales, "transaction_date")
    return purchases.groupBy("transaction_date").agg(
        F.sum("_amount").cast(MONEY).alias("revenue"),
        F.countDistinct("transaction_no").alias("number_of_transactions"),
        F.countDistinct("customer_no").alias("number_of_customers"),
        F.sum("_lines").alias("number_of_lines"),
    ).select(
        "transaction_date",
        day_of_week("transaction_date").alias("day_of_week"),
        "revenue",
        "number_of_transactions",
        "number_of_customers",
        "number_of_lines",
    )


def rolling_revenue(sales: DataFrame, window_days: int = 30) -> DataFrame:
    """Daily revenue with the total over the trailing `window_days` calendar days
    (today included) and that total per day of the window."""
    days = sales.filter(F.col("transaction_date").isNotNull()).groupBy("transaction_date").agg(
        F.sum("amount").alias("revenue")
    )
    trailing = (
        Window.orderBy(F.unix_date("transaction_date")).rangeBetween(-(window_days - 1), 0)
    )
    total = F.sum("revenue").over(trailing)
    return days.select(
        "transaction_date",
        "revenue",
        total.cast(MONEY).alias("trailing_revenue"),
        (total.cast("double") / F.lit(float(window_days))).alias("trailing_daily_average"),
    )


def weekday_by_month_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per month and day of the week as one wide row per month."""
    sums = [
        F.coalesce(F.sum(F.when(F.col("day_of_week") == d, F.col("amount"))), F.lit(0))
        .cast("decimal(33,2)")
        .alias(d.lower())
        for d in WEEKDAYS
    ]
    return sales.groupBy("year_month").agg(*sums, F.sum("amount").alias("total"))


def monthly_kpis(sales: DataFrame) -> DataFrame:
    """Per month: revenue, transactions, customers, new and returning customers and
    order value. A customer is new in the month of their earliest clean line."""
    purchases = _purchases(sales, "year_month", "transaction_date")
    months = purchases.groupBy("year_month").agg(
        F.sum("_amount").cast(MONEY).alias("revenue"),
        F.countDistinct("transaction_no").alias("number_of_transactions"),
        F.countDistinct("customer_no").alias("number_of_customers"),
    )
    first = (
        sales.filter(F.col("customer_no").isNotNull())
        .groupBy("customer_no")
        .agg(F.min("transaction_date").alias("_first"))
        .filter(F.col("_first").isNotNull())
        .groupBy(F.date_format("_first", "yyyy-MM").alias("year_month"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    out = months.join(first, "year_month", "left").withColumn(
        "new_customers", F.coalesce("new_customers", F.lit(0)).cast("long")
    )
    return out.select(
        "year_month",
        "revenue",
        "number_of_transactions",
        "number_of_customers",
        "new_customers",
        (F.col("number_of_customers") - F.col("new_customers")).alias("returning_customers"),
        ratio("revenue", "number_of_transactions").alias("average_order_value"),
    )


def product_sales_ranking(sales: DataFrame) -> DataFrame:
    """Revenue, units, transactions and customers per product with a dense rank by
    revenue (highest first, NULL revenue last), ranked without a single-task window.

    The products are checkpointed, as the ranks and the report both read them."""
    products = sales.groupBy("product_no").agg(
        F.sum("amount").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.countDistinct("transaction_no").alias("number_of_transactions"),
        F.countDistinct("customer_no").alias("number_of_customers"),
    ).checkpoint()
    ranked = count_before(products, "revenue", "_higher", descending=True, distinct_values=True)
    return ranked.select(
        "product_no",
        "revenue",
        "units",
        "number_of_transactions",
        "number_of_customers",
        (F.col("_higher") + 1).cast("int").alias("revenue_rank"),
    )


def top_products_per_month(sales: DataFrame, k: int = 10) -> DataFrame:
    """The products ranked k or better by revenue in each month; ties at the
    boundary are all kept. `rank() <= k` lets Spark keep only k candidates per
    month in every task before the shuffle."""
    revenue = (
        sales.filter(F.col("product_no").isNotNull() & F.col("amount").isNotNull())
        .groupBy("year_month", "product_no")
        .agg(F.sum("amount").alias("revenue"))
    )
    w = Window.partitionBy("year_month").orderBy(F.col("revenue").desc())
    return (
        revenue.withColumn("rank_in_month", F.rank().over(w))
        .filter(F.col("rank_in_month") <= k)
        .select("year_month", "product_no", "revenue", "rank_in_month")
    )


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """Transactions per number of distinct products, with share and revenue.

    The share's total is a window over the per-size rows, one per distinct
    basket size, so the baskets are computed once.
    """
    baskets = sales.filter(F.col("transaction_no").isNotNull()).groupBy("transaction_no").agg(
        F.countDistinct("product_no").alias("basket_size"),
        F.sum("amount").alias("_amount"),
    )
    total = F.sum("number_of_transactions").over(Window.partitionBy())
    return (
        baskets.groupBy("basket_size")
        .agg(F.count(F.lit(1)).alias("number_of_transactions"), F.sum("_amount").cast(MONEY).alias("revenue"))
        .select(
            "basket_size",
            "number_of_transactions",
            ratio("number_of_transactions", total).alias("share_of_transactions"),
            "revenue",
        )
    )


def net_revenue_by_month(
    raw: DataFrame, before: str | None = DEFAULT_BEFORE, country: str | None = DEFAULT_COUNTRY
) -> DataFrame:
    """Gross sales, returns and net revenue per month over deduplicated raw lines
    in the reporting scope. Returns count in the month of their own date."""
    lines = (
        raw.transform(drop_repeats)
        .transform(restrict_scope, before, country)
        .filter(F.col("price").isNotNull() & F.col("quantity").isNotNull())
        .withColumn("_value", F.col("price") * F.col("quantity"))
    )
    months = lines.groupBy(F.date_format("transaction_date", "yyyy-MM").alias("year_month")).agg(
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("_value"))), F.lit(0))
        .cast("decimal(33,2)")
        .alias("gross_revenue"),
        F.coalesce(-F.sum(F.when(F.col("quantity") < 0, F.col("_value"))), F.lit(0))
        .cast("decimal(33,2)")
        .alias("returns_value"),
    )
    return months.select(
        "year_month",
        "gross_revenue",
        "returns_value",
        (F.col("gross_revenue") - F.col("returns_value")).cast("decimal(33,2)").alias("net_revenue"),
        F.when(F.col("gross_revenue") != 0, ratio("returns_value", "gross_revenue")).alias("return_share"),
    )


def product_return_rates(raw: DataFrame) -> DataFrame:
    """Units sold and returned per product over deduplicated raw lines of all scopes."""
    lines = raw.transform(drop_repeats).filter(
        F.col("product_no").isNotNull() & F.col("quantity").isNotNull()
    )
    products = lines.groupBy("product_no").agg(
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))), F.lit(0))
        .cast("long")
        .alias("units_sold"),
        F.coalesce(-F.sum(F.when(F.col("quantity") < 0, F.col("quantity"))), F.lit(0))
        .cast("long")
        .alias("units_returned"),
        F.count_if(F.col("quantity") < 0).alias("return_lines"),
    )
    return products.withColumn(
        "return_rate", F.when(F.col("units_sold") != 0, ratio("units_returned", "units_sold"))
    )


def country_sales_summary(sales_all_countries: DataFrame) -> DataFrame:
    """Revenue, transactions, customers, lines and revenue share per exact country
    value (NULL as one), over sales cleaned without the country restriction."""
    purchases = _purchases(sales_all_countries, "country")
    countries = purchases.groupBy("country").agg(
        F.sum("_amount").cast(MONEY).alias("revenue"),
        F.countDistinct("transaction_no").alias("number_of_transactions"),
        F.countDistinct("customer_no").alias("number_of_customers"),
        F.sum("_lines").alias("number_of_lines"),
    )
    # Country revenues add up to the total; a window over the country rows saves a pass.
    total = F.sum("revenue").over(Window.partitionBy())
    return countries.withColumn("revenue_share", ratio("revenue", total))


def category_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units, customers and transactions per catalogue category and month.

    Lines whose code the catalogue lacks fall in category 'unlisted'. The join
    strategy is left to Spark's size estimate (and AQE's measured sizes), so
    the catalogue is broadcast while it is small and shuffle-joined when not.
    """
    catalogue = products.select("product_no", "category", F.lit(True).alias("_listed"))
    lines = sales.join(catalogue, "product_no", "left").withColumn(
        "category", F.when(F.col("_listed").isNull(), F.lit("unlisted")).otherwise(F.col("category"))
    )
    reduced = lines.groupBy("category", "year_month", "transaction_no", "customer_no").agg(
        F.sum("amount").alias("_amount"), F.sum("quantity").alias("_units")
    )
    return reduced.groupBy("category", "year_month").agg(
        F.sum("_amount").cast(MONEY).alias("revenue"),
        F.sum("_units").cast("long").alias("units"),
        F.countDistinct("customer_no").alias("number_of_customers"),
        F.countDistinct("transaction_no").alias("number_of_transactions"),
    )


def unsold_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Catalogue rows whose code is on no clean line."""
    sold = sales.select("product_no").filter(F.col("product_no").isNotNull()).distinct()
    return products.join(sold, "product_no", "left_anti")


def price_deviations(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per product, clean lines sold at a price other than the list price.

    Spark picks the join strategy from the catalogue's measured size.
    """
    catalogue = products.select("product_no", "unit_price").filter(F.col("unit_price").isNotNull())
    matched = sales.filter(F.col("price").isNotNull()).join(catalogue, "product_no", "inner")
    deviating = F.col("price") != F.col("unit_price")
    per_product = matched.groupBy("product_no").agg(
        F.first("unit_price").alias("list_price"),
        F.count(F.lit(1)).alias("matched_lines"),
        F.count_if(deviating).alias("deviating_lines"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum(F.when(deviating, F.col("unit_price") * F.col("quantity"))).alias("revenue_at_list"),
        F.sum(F.when(deviating, F.col("amount"))).alias("revenue_actual"),
    )
    return per_product.filter(F.col("deviating_lines") > 0)

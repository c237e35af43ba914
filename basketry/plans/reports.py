"""Ready-made reports over a folder of tables.

Each function takes a Spark session and a folder holding `shop_lines.parquet`
(and, where needed, `product_list.parquet` or `shop_line_updates.parquet`) and
returns the report as a DataFrame, with default parameters. They are thin
compositions of the operators; the clean table is rebuilt inside each plan,
so a report never reads a stale copy. Jobs that write tables are in
`basketry.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import approx, basket, cleaning, cohorts, follow_up, markets, metrics, models, prices, quality, restatements, returns, rfm, stock, trends
from basketry.plans import deliveries, jobs
from basketry.sources.tables import LINE_UPDATES, LINES, output_path, read_products, read_table_lines, table_path
from basketry.sources.versions import VersionedTables


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines table of `tables_dir`, with the declared schema."""
    return read_table_lines(spark, tables_dir)


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean sales rebuilt from the raw lines of `tables_dir` with the default cleaning rules."""
    return cleaning.clean_sales(read_table_lines(spark, tables_dir))


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`clean_lines` without product names, which no report over them needs."""
    return cleaning.clean_sales(read_table_lines(spark, tables_dir), names=False)


def _lines_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated raw lines without product names and arrival times."""
    return cleaning.drop_repeats(raw_lines(spark, tables_dir).drop("product_name", "loaded_at"))


# Audits of the raw lines.


def null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (line, NULL column) with the column's name first."""
    return quality.null_rows(raw_lines(spark, tables_dir))


def sentinel_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose `column` equals `value` exactly."""
    return quality.sentinel_rows(raw_lines(spark, tables_dir))


def cancelled_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with the marker in the number and quantity <= 0."""
    return quality.cancelled_strict(raw_lines(spark, tables_dir))


def cancelled_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with the marker in the number or quantity <= 0."""
    return quality.cancelled_any(raw_lines(spark, tables_dir))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line after the first of its key group, with its position (2, 3, ...) in the dedup order;
    NULL keys group like values.
    """
    return quality.duplicate_rows(raw_lines(spark, tables_dir))


def deduplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the first line of every key group; NULL keys form groups of their own."""
    return cleaning.drop_repeats(raw_lines(spark, tables_dir))


def data_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row audit: size, NULLs per column, placeholder customers, ranges, cancellations and the
    surplus of repeated (transaction, product, quantity).
    """
    return quality.data_quality_audit(raw_lines(spark, tables_dir))


def unknown_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes on lines that the catalogue lacks, with how they are used."""
    return quality.unknown_products(raw_lines(spark, tables_dir), read_products(spark, tables_dir))


def product_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes typed under two or more distinct names, with the names sorted."""
    return quality.product_name_conflicts(raw_lines(spark, tables_dir))


def country_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal forms shared by two or more raw country values."""
    return quality.country_name_variants(raw_lines(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction month: lines, lines loaded more than `max_lag_days` after 00:00 UTC of their
    date, their share and the largest lag in hours.
    """
    return quality.late_arrivals(raw_lines(spark, tables_dir))


def split_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose clean lines span more than one date or more than one customer."""
    from pyspark.sql import functions as F

    sales = _sales(spark, tables_dir)
    per = sales.filter(F.col("transaction_no").isNotNull()).groupBy("transaction_no").agg(
        F.countDistinct("transaction_date").alias("date_count"),
        F.countDistinct("customer_no").alias("customer_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    return per.filter((F.col("date_count") >= 2) | (F.col("customer_count") >= 2))


def match_cancellations_to_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cancellation with the sale that it most likely reverses, if there is one."""
    return returns.match_cancellations_to_sales(_lines_once(spark, tables_dir))


# Order and customer metrics.


def average_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total revenue, distinct transactions and revenue per transaction, one row."""
    return metrics.average_order_value(_sales(spark, tables_dir))


def sales_kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline metrics in one row: revenue, order value, purchase frequency, repeat purchase rate and
    average days between purchases.
    """
    return metrics.sales_kpi_report(_sales(spark, tables_dir))


def purchase_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (customer, transaction, date), NULLs as values, with its lines and amount."""
    return metrics.purchase_history(_sales(spark, tables_dir))


def repeat_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers (NULL is one) with at least `min_purchases` distinct transaction numbers."""
    return metrics.repeat_customers(_sales(spark, tables_dir))


def customer_purchase_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average days between purchases of each customer with two or more purchases."""
    return metrics.customer_purchase_intervals(_sales(spark, tables_dir))


def transaction_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value and line count of each (transaction, date, customer) purchase."""
    return metrics.transaction_totals(_sales(spark, tables_dir))


# Sales trends.


def monthly_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per month with change from the previous month with sales and a dense revenue rank,
    sorted by month.
    """
    return trends.monthly_sales_trend(_sales(spark, tables_dir))


def sales_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct transactions and revenue per day of the week, busiest first."""
    return trends.sales_by_weekday(_sales(spark, tables_dir))


def sales_by_day_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and transactions per day of the month pooled over all months."""
    return trends.sales_by_day_of_month(_sales(spark, tables_dir))


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, transactions, customers and lines of every day with sales."""
    return trends.daily_sales(_sales(spark, tables_dir))


def rolling_30_day_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue of the clean sales with its trailing 30-day total and daily average."""
    return trends.rolling_revenue(_sales(spark, tables_dir), window_days=30)


def weekday_by_month_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per month and day of the week as one wide row per month."""
    return trends.weekday_by_month_revenue(_sales(spark, tables_dir))


def monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: revenue, transactions, customers, new and returning customers and order value."""
    return trends.monthly_kpis(_sales(spark, tables_dir))


def product_sales_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units, transactions and customers per product with a dense rank by revenue (highest
    first, NULL revenue last), ranked without a single-task window.
    """
    return trends.product_sales_ranking(_sales(spark, tables_dir))


def top_products_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products ranked k or better by revenue in each month; ties at the boundary are all kept."""
    return trends.top_products_per_month(_sales(spark, tables_dir), k=10)


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per number of distinct products, with share and revenue."""
    return trends.basket_size_distribution(_sales(spark, tables_dir))


def net_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross sales, returns and net revenue per month over deduplicated raw lines in the reporting scope."""
    return trends.net_revenue_by_month(raw_lines(spark, tables_dir))


def product_return_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold and returned per product over deduplicated raw lines of all scopes."""
    return trends.product_return_rates(raw_lines(spark, tables_dir))


def country_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, transactions, customers, lines and revenue share per exact country value (NULL as one),
    over sales cleaned without the country restriction.
    """
    sales = cleaning.clean_sales(raw_lines(spark, tables_dir), country=None, names=False)
    return trends.country_sales_summary(sales)


def category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units, customers and transactions per catalogue category and month."""
    return trends.category_sales(_sales(spark, tables_dir), read_products(spark, tables_dir))


def unsold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows whose code is on no clean line."""
    return trends.unsold_products(_sales(spark, tables_dir), read_products(spark, tables_dir))


def price_deviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, clean lines sold at a price other than the list price."""
    return trends.price_deviations(_sales(spark, tables_dir), read_products(spark, tables_dir))


# Cohorts.


def customer_active_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (customer, month) pairs; a NULL customer is a customer of its own."""
    return cohorts.customer_active_months(_sales(spark, tables_dir))


def first_purchase_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's earliest clean date and its month; NULL is one customer."""
    return cohorts.first_purchase_month(_sales(spark, tables_dir))


def cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active customers per cohort and month, before dividing by cohort size."""
    return cohorts.cohort_activity(_sales(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each cohort active in each later month; a cohort's own month is 1 and a gap month has
    no row, so retention can rise again.
    """
    return cohorts.cohort_retention(_sales(spark, tables_dir))


def cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of each cohort in each month, in total and per cohort customer."""
    return cohorts.cohort_revenue(_sales(spark, tables_dir))


def customer_cumulative_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's spend per active month with the running total and month count."""
    return cohorts.customer_cumulative_spend(_sales(spark, tables_dir))


# RFM segmentation.


def rfm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last purchase date, recency in days, purchases and spend per customer."""
    return rfm.rfm_metrics(_sales(spark, tables_dir))


def rfm_percent_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ascending percent rank of frequency and monetary over all customers: customers with a
    strictly smaller value over (customers - 1), NULL smallest, ties equal, 0 for a single customer.
    """
    return rfm.rfm_percent_ranks(rfm.rfm_metrics(_sales(spark, tables_dir)))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM scores and segment of every customer of the clean sales."""
    return rfm.customer_segmentation(_sales(spark, tables_dir))


def rfm_segment_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known customers per segment and their share, largest first."""
    return rfm.rfm_segment_sizes(rfm.customer_segmentation(_sales(spark, tables_dir)))


def segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers moving between segments from a snapshot to the end of the data."""
    return rfm.segment_migration(_sales(spark, tables_dir))


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per known customer: cohort, activity, rhythm, RFM values and segment."""
    return rfm.customer_profile(_sales(spark, tables_dir))


# Market baskets.


def item_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products held by at least `min_item_support` of all transactions."""
    return basket.item_support(_sales(spark, tables_dir))


def pair_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered pairs of different products in at least `min_pair_support` of all transactions, both
    directions listed.
    """
    return basket.pair_support(_sales(spark, tables_dir))


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures for frequent pairs whose two products are frequent items."""
    return basket.association_rules(_sales(spark, tables_dir))


def cross_sell_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed rules A ---> B passing confidence >= min_confidence, lift > min_lift and leverage >
    min_leverage, sorted by antecedent, then confidence and frequency descending.
    """
    return basket.cross_sell_recommendations(_sales(spark, tables_dir))


def product_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unordered product pair held together by at least `min_pair_count` transactions, with
    single counts and Jaccard similarity.
    """
    return basket.product_cooccurrence(_sales(spark, tables_dir))


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All product sets of any size held by at least `min_support` of transactions."""
    return basket.frequent_itemsets(_sales(spark, tables_dir))


def customer_cross_sell_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, rule consequents they have not bought whose antecedent they have."""
    sales = _sales(spark, tables_dir)
    rules = basket.cross_sell_recommendations(sales)
    return basket.customer_cross_sell_candidates(sales, rules)


# Approximate reports.


def approx_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers and transactions per month, and exact revenue."""
    return approx.approx_customers_by_month(_sales(spark, tables_dir))


def approx_purchase_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of purchase value per month of the transaction date."""
    return approx.approx_purchase_value_quantiles(_sales(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products on at least `min_share` of all clean lines with a known product."""
    return approx.approx_top_products(_sales(spark, tables_dir))


def approx_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM scores and segments with approximate frequency and monetary ranks."""
    return approx.approx_rfm_scores(_sales(spark, tables_dir))


def sampled_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-sell rules mined from a `fraction` sample of whole baskets."""
    return approx.sampled_association_rules(_sales(spark, tables_dir))


def follow_up_purchase_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that customers buy on a later day after buying another one."""
    return follow_up.follow_up_purchase_rules(_sales(spark, tables_dir))


def product_affinity_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-sell rules of each country's own baskets."""
    return markets.product_affinity_by_country(cleaning.clean_sales(raw_lines(spark, tables_dir), country=None, names=False))


def monthly_revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue change by new, reactivated, growing, shrinking and lost customers."""
    return cohorts.monthly_revenue_bridge(_sales(spark, tables_dir))


# Predictive reports.


def churn_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each identified customer buys nothing in the `horizon_days` after the last
    sales date.
    """
    return models.churn_prediction(_sales(spark, tables_dir))


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected spend of each customer over the next year."""
    return models.customer_lifetime_value(_sales(spark, tables_dir))


def rfm_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every identified customer's RFM values and cluster, with the cluster's size and means."""
    return models.rfm_clusters(_sales(spark, tables_dir))


def product_recommendations_collaborative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each identified customer, the k products they have not bought that customers with similar
    purchase histories buy, best first.
    """
    return models.product_recommendations_collaborative(_sales(spark, tables_dir))


def monthly_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue with a least-squares linear trend and `horizon` months forecast."""
    return models.monthly_revenue_forecast(_sales(spark, tables_dir))


# Jobs that write tables. Output goes to a stable folder per job and source
# under the session's shared `spark.checkpoint.dir`, replaced on every run.


def build_clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw lines, write the table partitioned by month and read it back."""
    target = output_path(spark, "clean_sales", tables_dir)
    return jobs.build_clean_table(raw_lines(spark, tables_dir), target)


def customer_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the customer segment table and read it back."""
    target = output_path(spark, "customer_segments", tables_dir)
    return jobs.write_segments(_sales(spark, tables_dir), target)


def quarantine_invalid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split lines into valid ones and rejected ones with the first failed check."""
    base = output_path(spark, "validated_lines", tables_dir)
    return jobs.quarantine_invalid_lines(
        raw_lines(spark, tables_dir), read_products(spark, tables_dir), f"{base}/valid", f"{base}/rejected"
    )


def ingest_shop_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read delivered line files with the declared schema (renaming by `name_map`) and write them
    unchanged as the raw table at `target`, partitioned by month.
    """
    target = output_path(spark, "raw_lines", tables_dir)
    return jobs.ingest_lines(spark, table_path(tables_dir, LINES), target)


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the clean table once, run every standard report over it and write each to
    `<target>/<report>`; returns (report_name, row_count, output_path).
    """
    return jobs.publish_reports(raw_lines(spark, tables_dir), output_path(spark, "reports", tables_dir))


def _two_deliveries(spark: SparkSession, tables_dir: str, job: str, derive=None) -> tuple[VersionedTables, int, int]:
    """Tables published from `shop_lines` alone, then with `shop_line_updates` merged in, and both versions."""
    tables = VersionedTables(spark, output_path(spark, job, tables_dir))
    first = deliveries.start_tables(raw_lines(spark, tables_dir), tables, derive=derive)
    updates = read_table_lines(spark, tables_dir, LINE_UPDATES)
    return tables, first, deliveries.apply_delivery(updates, tables, derive=derive)


def incremental_clean_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge a later delivery into the table so it equals a full rebuild over both."""
    tables, _, latest = _two_deliveries(spark, tables_dir, "incremental_clean_sales")
    return tables.read(deliveries.CLEAN, latest)


def publish_clean_sales_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the clean sales anew after a later delivery, and list the rows that changed."""
    tables, first, latest = _two_deliveries(spark, tables_dir, "clean_sales_versions")
    updates = read_table_lines(spark, tables_dir, LINE_UPDATES)
    return tables.changes(deliveries.CLEAN, first, latest, lambda sales: deliveries.of_delivered_keys(sales, updates))


def refresh_reports_after_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the clean sales and all standard reports up to date with a later delivery, and compare each month's figures."""
    tables, first, latest = _two_deliveries(spark, tables_dir, "refreshed_reports", deliveries.derive_reports)
    return deliveries.compare_figures(tables, first, latest)


def sales_net_of_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean sales with the units that later cancellations took from them, and read them back."""
    return jobs.write_net_sales(raw_lines(spark, tables_dir), output_path(spark, "net_sales", tables_dir))


def repair_missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw lines with missing values filled, and a report of what was filled, and read the lines back."""
    base = output_path(spark, "repaired_lines", tables_dir)
    return jobs.repair_lines(raw_lines(spark, tables_dir), read_products(spark, tables_dir), f"{base}/lines", f"{base}/report")


# Late lines and prices over time.


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue as reported on the first day of every later month, over all deliveries."""
    updates = read_table_lines(spark, tables_dir, LINE_UPDATES)
    return restatements.revenue_restatements(raw_lines(spark, tables_dir).unionByName(updates))


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which each product's usual price stayed the same, with the discounts given."""
    return prices.product_price_history(_sales(spark, tables_dir))


# More views of customers.


def returns_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and value of each customer's purchases and returns."""
    return returns.returns_by_customer(_lines_once(spark, tables_dir))


def cohort_retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each weekly cohort that is active in each later week."""
    return cohorts.cohort_retention_weekly(_sales(spark, tables_dir))


def rfm_quintile_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM scores on five bands beside those on three, with the size of each group."""
    return rfm.rfm_quintile_scores(rfm.customer_segmentation(_sales(spark, tables_dir)))


def product_stock_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each product to stock, so that the next four weeks' sales are very likely covered."""
    return stock.product_stock_forecast(_sales(spark, tables_dir))

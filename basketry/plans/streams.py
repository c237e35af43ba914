"""Ready-made streaming runs over a folder of tables.

Each function streams `shop_lines.parquet` (or `shop_line_updates.parquet`)
from a folder of tables through one of the jobs in `basketry.streaming`,
processes everything available, and returns what the sink holds. Sinks and
checkpoints live in a stable folder per job and source under the session's
`spark.checkpoint.dir`, so running a function again resumes from its
checkpoint: lines already processed are neither lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.plans import deliveries
from basketry.schema import RAW_COLUMNS, RAW_SCHEMA
from basketry.sources.tables import LINE_UPDATES, LINES, output_path, read_table_lines
from basketry.sources.versions import VersionedTables
from basketry.streaming import lines as streaming


def _table_stream(spark: SparkSession, tables_dir: str, name: str = LINES) -> DataFrame:
    # A pattern finds the table both as one file and as a folder of part files.
    return streaming.lines_stream(spark, f"{tables_dir}/{name}.parque[t]")


def _maintain(spark: SparkSession, tables_dir: str, job: str) -> VersionedTables:
    base = output_path(spark, job, tables_dir)
    tables = VersionedTables(spark, f"{base}/tables")
    stream = _table_stream(spark, tables_dir)
    streaming.merge_deliveries(stream, tables, f"{base}/checkpoint", derive=streaming.derive_monthly).awaitTermination()
    if not tables.latest():  # no file has arrived yet
        deliveries.start_tables(spark.createDataFrame([], RAW_SCHEMA), tables, derive=streaming.derive_monthly)
    return tables


def streaming_clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw lines into a maintained clean sales table and return the table."""
    return _maintain(spark, tables_dir, "streaming_clean_sales").read(deliveries.CLEAN)


def streaming_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw lines and return the monthly revenue kept up to date from them."""
    months = _maintain(spark, tables_dir, "streaming_monthly_revenue").read(streaming.MONTHLY_REVENUE)
    return months.select("year_month", "revenue", "number_of_transactions", "number_of_customers")


def streaming_customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw lines and return each customer's recency, frequency and spend kept from them."""
    return streaming.customer_rfm(_maintain(spark, tables_dir, "streaming_customer_rfm").read(streaming.CUSTOMER_MONTHS))


def streaming_updates_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table of the first delivery, then the later delivery streamed into it."""
    base = output_path(spark, "streaming_updates_merge", tables_dir)
    tables = VersionedTables(spark, f"{base}/tables")
    if not tables.latest():
        deliveries.start_tables(read_table_lines(spark, tables_dir), tables)
    updates = _table_stream(spark, tables_dir, LINE_UPDATES)
    streaming.merge_deliveries(updates, tables, f"{base}/checkpoint").awaitTermination()
    return tables.read(deliveries.CLEAN)


def streaming_cancellation_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw lines and return the cancellation alerts emitted, each line once."""
    base = output_path(spark, "streaming_cancellation_feed", tables_dir)
    streaming.cancellation_feed(_table_stream(spark, tables_dir), f"{base}/alerts", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/alerts").select(*RAW_COLUMNS)


def streaming_late_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw lines and return those routed to quarantine for arriving too late."""
    base = output_path(spark, "streaming_late_line_quarantine", tables_dir)
    for q in streaming.late_line_routing(
        _table_stream(spark, tables_dir), f"{base}/on_time", f"{base}/quarantine", f"{base}/checkpoint"
    ):
        q.awaitTermination()
    return spark.read.parquet(f"{base}/quarantine").select(*RAW_COLUMNS, "lag_hours")


def streaming_daily_revenue_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw lines and return daily revenue windows emitted once the watermark passed them."""
    base = output_path(spark, "streaming_daily_revenue_watermark", tables_dir)
    streaming.daily_revenue_watermarked(
        _table_stream(spark, tables_dir), f"{base}/daily", f"{base}/checkpoint"
    ).awaitTermination()
    return spark.read.parquet(f"{base}/daily").select("transaction_date", "revenue", "number_of_lines")

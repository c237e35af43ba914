"""Structured Streaming jobs over delivered line files.

Lines arrive as Parquet files in a landing folder; each job reads them as a
file stream with the declared schema, keeps its progress in a checkpoint
folder and can be stopped and restarted at any point.

* Stateless routing (cancellation alerts, late-line quarantine) writes to
  file sinks, whose commit log makes every file visible exactly once.
* Large deliveries are merged into a table of held lines, which only shuffles lines
  with a delivered key.
* For many small batches, the clean table is maintained from state that the stream keeps on disk: for each key,
  the line that comes first in the dedup order and the months in which lines of
  the key were offered. A micro-batch updates the keys that it delivers, and the
  table is rewritten only in the months of lines that really changed. No batch
  is joined to the history of all lines.
* Everything derived from the clean table changes with it in one version, and
  replaying a batch after a failure gives the same version again.
* The event-time report uses a watermark, so its state stays bounded and
  windows are emitted once the watermark passes them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.columns import is_cancelled_any, lag_hours, year_month
from basketry.operators import cleaning, metrics
from basketry.plans import deliveries
from basketry.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, DEDUP_KEYS, DEDUP_ORDER, DEFAULT_BEFORE, DEFAULT_COUNTRY, MONEY, RAW_COLUMNS, RAW_SCHEMA
from basketry.sources.versions import Draft, VersionedTables


def lines_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw lines of the Parquet files in `folder`, as a stream.

    Files are taken oldest first, so deliveries written in arrival order are
    read in that order.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


#: State of any size: keys lie on the executors' disks, and memory has one bound for all of an executor's partitions.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state on disk, unless the session names a state store of its own."""
    own = [k for k in _STATE_ON_DISK if spark.conf.get(k, None) is not None]
    if not own:
        for k, v in _STATE_ON_DISK.items():
            spark.conf.set(k, v)
    try:
        yield
    finally:
        if not own:
            for k in _STATE_ON_DISK:
                spark.conf.unset(k)


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Stateless routing.


def cancellation_feed(
    lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every cancellation line (marker in the number or quantity <= 0) to
    the alert sink, once per occurrence."""
    alerts = lines.filter(is_cancelled_any()).select(*RAW_COLUMNS)
    return _run(
        alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink),
        available_now,
    )


def late_line_routing(
    lines: DataFrame,
    on_time_sink: str,
    quarantine_sink: str,
    checkpoint: str,
    max_lag_days: float = 7,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Send lines loaded more than `max_lag_days` after 00:00 UTC of their date,
    or with no date, to quarantine with their lag in hours; pass the rest on."""
    tagged = lines.withColumn("lag_hours", lag_hours("loaded_at", "transaction_date"))
    late = F.col("transaction_date").isNull() | (F.col("lag_hours") > F.lit(float(max_lag_days) * 24.0))
    quarantine = _run(
        tagged.filter(late)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .option("path", quarantine_sink),
        available_now,
    )
    on_time = _run(
        tagged.filter(~late)
        .drop("lag_hours")
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/on_time")
        .option("path", on_time_sink),
        available_now,
    )
    return quarantine, on_time


# Maintained clean table and the tables derived from it.

MONTHLY_REVENUE, CUSTOMER_MONTHS = "monthly_revenue", "customer_months"


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, distinct transactions and distinct customers per month."""
    return sales.groupBy("year_month").agg(
        F.sum("amount").alias("revenue"),
        F.countDistinct("transaction_no").alias("number_of_transactions"),
        F.countDistinct("customer_no").alias("number_of_customers"),
    )


def customer_months(sales: DataFrame) -> DataFrame:
    """Purchases and spend of each customer in each month, from which RFM values add up."""
    purchases = metrics.transaction_totals(sales).withColumn("year_month", year_month("transaction_date"))
    return purchases.groupBy("customer_no", "year_month").agg(
        F.max("transaction_date").alias("last_active_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("transaction_amount").cast(MONEY).alias("monetary"),
    )


def customer_rfm(months: DataFrame) -> DataFrame:
    """Recency, frequency and spend of every customer from `customer_months`, as of the latest purchase of all."""
    customers = months.groupBy("customer_no").agg(
        F.max("last_active_date").alias("last_active_date"),
        F.sum("frequency").alias("frequency"),
        F.sum("monetary").cast(MONEY).alias("monetary"),
    )
    latest = months.agg(F.max("last_active_date")).scalar()
    return customers.select(
        "customer_no", "last_active_date", F.datediff(latest, "last_active_date").alias("recency"), "frequency", "monetary"
    )


def derive_monthly(draft: Draft, months: list[str] | None = None) -> None:
    """Write the tables derived from the draft's clean sales, for the given months or all of them."""
    sales = draft.read(deliveries.CLEAN)
    if months is not None:
        sales = sales.where(F.col("year_month").isin([m for m in months if m is not None]))
    draft.write_months(MONTHLY_REVENUE, monthly_revenue(sales), months)
    draft.write_months(CUSTOMER_MONTHS, customer_months(sales), months)


def _ensure_tables(tables: VersionedTables) -> None:
    """Publish the clean table without rows if there is none yet."""
    if not tables.latest():
        draft = tables.draft()
        draft.write_months(deliveries.CLEAN, tables.spark.createDataFrame([], CLEAN_SCHEMA))
        derive_monthly(draft)
        draft.publish()


def _first_lines(lines: DataFrame) -> DataFrame:
    """For each key of a stream of lines, the `first` in the dedup order and the `months` offered."""
    return (
        cleaning.drop_cancellations(lines)
        .groupBy(*DEDUP_KEYS)
        .agg(F.min(F.struct(*DEDUP_ORDER)).alias("first"), F.collect_set(year_month("transaction_date")).alias("months"))
    )


def _changed_months(old: DataFrame, new: DataFrame) -> list[str]:
    """The months of rows that only one of two sets of clean sales has; each set has a key once."""
    side = lambda rows, name: rows.select(*[F.col(k).alias(f"{name}_{k}") for k in DEDUP_KEYS], F.struct(*CLEAN_COLUMNS).alias(name))
    same_key = [F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}")) for k in DEDUP_KEYS]
    moved = side(old, "old").join(side(new, "new"), same_key, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    months = moved.select(F.explode(F.array("old.year_month", "new.year_month")).alias("month")).where("month IS NOT NULL")
    return [r.month for r in months.distinct().collect()]  # calendar months


def _update_clean(changed: DataFrame, tables: VersionedTables, before: str, country: str | None) -> None:
    """Bring the clean table up to date with the keys of a batch, as `_first_lines` gives them."""
    draft = tables.draft()
    clean = draft.read(deliveries.CLEAN)
    changed = changed.persist()
    try:
        offered = [r[0] for r in changed.select(F.explode("months")).distinct().collect()]  # calendar months
        now = cleaning.enrich_sales(cleaning.restrict_scope(changed.select(*DEDUP_KEYS, "first.*"), before, country))
        keys = changed.select(*[F.col(k).alias(f"changed_{k}") for k in DEDUP_KEYS])
        of_batch = [F.col(k).eqNullSafe(F.col(f"changed_{k}")) for k in DEDUP_KEYS]
        possible = clean.where(F.col("year_month").isin(offered))
        held = possible.join(keys, of_batch, "left_semi")
        months = _changed_months(held, now)
        if months:
            in_months = F.col("year_month").isin(months)
            kept = clean.where(in_months).join(keys, of_batch, "left_anti")
            draft.write_months(deliveries.CLEAN, kept.unionByName(now.where(in_months)), months)
            derive_monthly(draft, months)
            draft.publish()
    finally:
        changed.unpersist()


def maintain_clean_sales(
    lines: DataFrame,
    tables: VersionedTables,
    checkpoint: str,
    before: str = DEFAULT_BEFORE,
    country: str | None = DEFAULT_COUNTRY,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the clean table equal to a batch rebuild over every line streamed so far.

    A late line that comes first in the dedup order replaces the held line of
    its key, whatever the batches. Monthly revenue and the customers' months are
    kept with it. `before` is a date: with None, undated lines of a stream
    would have no month to be kept in, and are left out.
    """
    _ensure_tables(tables)
    dated = lines.where(F.col("transaction_date").isNotNull()) if before is None else lines

    def update(batch: DataFrame, batch_id: int) -> None:
        _update_clean(batch, tables, before, country)

    writer = _first_lines(lines).writeStream.outputMode("update").foreachBatch(update)
    with _state_on_disk(tables.spark):
        return _run(writer.option("checkpointLocation", checkpoint), available_now)


def merge_deliveries(
    lines: DataFrame,
    tables: VersionedTables,
    checkpoint: str,
    before: str | None = DEFAULT_BEFORE,
    country: str | None = DEFAULT_COUNTRY,
    available_now: bool = True,
    derive: deliveries.Derive | None = None,
) -> StreamingQuery:
    """Merge streamed lines into the tables that `deliveries.start_tables` makes from earlier lines or the first micro-batch.

    Each micro-batch is merged like a delivery of its own, and the stream keeps
    no state beside the tables. That suits large deliveries. With many small
    ones, `maintain_clean_sales` spares reading the keys of all held lines each time.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        if tables.latest():
            deliveries.apply_delivery(batch, tables, before, country, derive)
        else:
            deliveries.start_tables(batch, tables, before, country, derive)

    return _run(lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), available_now)


def daily_revenue_watermarked(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    delay: str = "3 days",
    before: str | None = DEFAULT_BEFORE,
    country: str | None = DEFAULT_COUNTRY,
    available_now: bool = True,
) -> StreamingQuery:
    """Daily revenue of in-scope sale lines in one-day event-time windows.

    Event time is 00:00 UTC of the transaction date. A day is emitted once the
    watermark (latest event time seen minus `delay`) passes its end, and lines
    for days already behind the watermark are dropped. Lines repeated in full
    within the watermark are counted once.
    """
    timed = lines.withColumn("event_time", F.timestamp_seconds(F.unix_date("transaction_date").cast("long") * 86400))
    # The cutoff is a condition on the event time, so that lines after it still move the watermark on.
    known = timed.withWatermark("event_time", delay)
    sales = cleaning.restrict_scope(cleaning.drop_cancellations(known), None, country)
    if before:
        sales = sales.filter(F.col("event_time") < F.lit(f"{before} 00:00:00+00:00").cast("timestamp"))
    deduped = sales.dropDuplicatesWithinWatermark(
        [c for c in RAW_COLUMNS if c != "loaded_at"]
    )
    days = deduped.groupBy(F.window("event_time", "1 day")).agg(
        F.sum(F.col("price") * F.col("quantity")).alias("revenue"),
        F.count(F.lit(1)).alias("number_of_lines"),
    )
    out = days.select(
        F.date_from_unix_date((F.unix_seconds(F.col("window.start")) / 86400).cast("int")).alias("transaction_date"), "revenue", "number_of_lines"
    )
    return _run(
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", sink),
        available_now,
    )

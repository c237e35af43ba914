"""Streams stopped between deliveries and restarted from their checkpoints give
the same tables as one batch run over every delivery, and reruns add nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from basketry.operators import cleaning, quality, rfm
from basketry.plans import streams
from basketry.plans.deliveries import CLEAN
from basketry.schema import CLEAN_COLUMNS, RAW_COLUMNS
from basketry.sources.tables import output_path, read_table_lines
from basketry.sources.versions import VersionedTables
from basketry.streaming import lines as streaming
from support import data_dir, line, lines_frame


def _rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def _deliveries(spark, parts=3):
    raw = read_table_lines(spark, data_dir("odd"))
    share = F.pmod(F.xxhash64(*RAW_COLUMNS), F.lit(parts))
    return raw, [raw.filter(share == i) for i in range(parts)]


def test_clean_table_survives_restarts(spark, scratch_dir):
    raw, deliveries = _deliveries(spark)
    landing = os.path.join(scratch_dir, "landing")
    tables = VersionedTables(spark, os.path.join(scratch_dir, "tables"))
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    for i, delivery in enumerate(deliveries):
        delivery.write.parquet(os.path.join(landing, f"delivery-{i}"))
        # A fresh query each time: the previous one has stopped, as after a restart.
        stream = streaming.lines_stream(spark, landing + "/*")
        streaming.maintain_clean_sales(stream, tables, checkpoint).awaitTermination()
    expected = _rows(cleaning.clean_sales(raw), CLEAN_COLUMNS)
    assert _rows(tables.read(CLEAN), CLEAN_COLUMNS) == expected
    # Neither a restart without lines nor repeated lines change a table, so no version is published.
    version = tables.latest()
    for repeats in (None, deliveries[0]):
        if repeats is not None:
            repeats.write.parquet(os.path.join(landing, "repeats"))
        streaming.maintain_clean_sales(streaming.lines_stream(spark, landing + "/*"), tables, checkpoint).awaitTermination()
        assert _rows(tables.read(CLEAN), CLEAN_COLUMNS) == expected
        assert tables.latest() == version


def test_cancellation_alerts_are_emitted_once(spark, scratch_dir):
    raw, deliveries = _deliveries(spark, parts=2)
    landing = os.path.join(scratch_dir, "landing")
    alerts = os.path.join(scratch_dir, "alerts")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    for i, delivery in enumerate(deliveries + [None]):
        if delivery is not None:
            delivery.write.parquet(os.path.join(landing, f"delivery-{i}"))
        streaming.cancellation_feed(streaming.lines_stream(spark, landing + "/*"), alerts, checkpoint).awaitTermination()
    got = spark.read.parquet(alerts)
    assert _rows(got, RAW_COLUMNS) == _rows(quality.cancelled_any(raw), RAW_COLUMNS)


def test_changed_months_are_those_of_rows_that_differ(spark):
    row = lambda no, day, price: line(no, day, "A", "Mug", price, 1, "1")
    clean = lambda *rows: cleaning.clean_sales(lines_frame(spark, list(rows)))
    old = clean(row("1", "2019-01-05", "2.00"), row("2", "2019-02-05", "2.00"), row("3", "2019-03-05", "2.00"), row(None, "2019-04-05", "2.00"))
    new = clean(row("1", "2019-01-05", "2.00"), row("2", "2019-05-05", "2.00"), row("3", "2019-03-05", "3.00"), row(None, "2019-04-05", "2.00"), row("6", "2019-06-05", "2.00"))
    assert sorted(streaming._changed_months(old, new)) == ["2019-02", "2019-03", "2019-05", "2019-06"]


def test_state_lies_on_disk_unless_the_session_names_a_store(spark, scratch_dir):
    raw, _ = _deliveries(spark)
    raw.write.parquet(os.path.join(scratch_dir, "landing", "all"))
    tables = VersionedTables(spark, os.path.join(scratch_dir, "tables"))
    query = streaming.maintain_clean_sales(streaming.lines_stream(spark, scratch_dir + "/landing/*"), tables, os.path.join(scratch_dir, "checkpoint"))
    query.awaitTermination()
    assert "rocksdbBytesCopied" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_customer_figures_follow_deliveries(spark, scratch_dir):
    raw, deliveries = _deliveries(spark, parts=2)
    tables = VersionedTables(spark, os.path.join(scratch_dir, "tables"))
    for i, delivery in enumerate(deliveries):
        delivery.write.parquet(os.path.join(scratch_dir, "landing", f"delivery-{i}"))
        stream = streaming.lines_stream(spark, scratch_dir + "/landing/*")
        streaming.maintain_clean_sales(stream, tables, os.path.join(scratch_dir, "checkpoint")).awaitTermination()
    columns = ["customer_no", "last_active_date", "recency", "frequency", "monetary"]
    kept = streaming.customer_rfm(tables.read(streaming.CUSTOMER_MONTHS))
    assert _rows(kept, columns) == _rows(rfm.rfm_metrics(cleaning.clean_sales(raw)), columns)


def test_streamed_tables_are_merged_without_a_state_of_every_key(spark, scratch_dir):
    raw, deliveries = _deliveries(spark, parts=2)
    landing = f"{scratch_dir}/shop_lines.parquet"
    os.makedirs(landing)
    assert streams.streaming_customer_rfm(spark, scratch_dir).count() == 0
    for delivery in deliveries:
        delivery.write.mode("append").parquet(landing)
        customers = streams.streaming_customer_rfm(spark, scratch_dir)
    assert _rows(customers, customers.columns) == _rows(rfm.rfm_metrics(cleaning.clean_sales(raw)), customers.columns)
    checkpoint = f"{output_path(spark, 'streaming_customer_rfm', scratch_dir)}/checkpoint"
    assert os.path.exists(f"{checkpoint}/commits/1") and not os.path.exists(f"{checkpoint}/state")

"""Merged deliveries equal a rebuild, streams read every file, and ingest names a bad file's column."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketry.plans import deliveries, streams
from basketry.sources.tables import SchemaMismatch, read_lines
from basketry.sources.versions import VersionedTables
from basketry.streaming import lines as streaming
from support import line, lines_frame

FIRST = [
    line("1", "2019-05-20", "A", "Mug", "10.00", 2, "7"),
    line("2", "2019-04-02", "B", "Tea", "5.00", 1, "7"),
    line("3", "2019-02-03", "C", "Cup", "4.00", 1, "8"),
]
#: The first line moves from May, its month's only line, to March; the third is replaced by one from France.
LATER = [
    line("1", "2019-03-20", "A", "Mug", "10.00", 2, "7"),
    line("3", "2019-02-01", "C", "Cup", "4.00", 1, "8", country="France"),
    line("4", "2019-06-01", "D", "Lamp", "20.00", 1, "9"),
]


def content(df):
    return sorted(map(str, df.collect()))


def derive_copy(draft, months):
    draft.write("copy", draft.read(deliveries.CLEAN))


@pytest.fixture()
def tables(spark, scratch_dir):
    tables = VersionedTables(spark, f"{scratch_dir}/tables")
    deliveries.start_tables(lines_frame(spark, FIRST), tables, derive=derive_copy)
    return tables


def files(folder):
    return {path: os.path.getmtime(path) for path in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def test_only_lines_with_a_delivered_key_are_shuffled_again(spark):
    # Made-up lines; some keys have a NULL.
    held = lines_frame(spark, [line(str(i), "2019-05-20", None if i % 5 == 0 else "A", "Mug", "10.00", 2, "7") for i in range(3000)])
    delivery = held.where("transaction_no % 10 = 0")
    found = deliveries.mark_delivered(held, delivery)
    marked = {r.transaction_no for r in found.where("maybe_delivered").collect()}
    assert found.count() == 3000 and {str(i) for i in range(0, 3000, 10)} <= marked and len(marked) < 320
    assert "hashpartitioning(transaction_no" not in found._jdf.queryExecution().toString()


def test_changes_are_found_among_the_delivered_keys(spark, tables):
    later = lines_frame(spark, LATER)
    deliveries.apply_delivery(later, tables)
    compared = []

    def among(sales):
        compared.append(deliveries.of_delivered_keys(sales, later))
        return compared[-1]

    assert content(tables.changes(deliveries.CLEAN, 1, 2, among)) == content(tables.changes(deliveries.CLEAN, 1, 2))
    assert [{r.transaction_no for r in side.collect()} for side in compared] == [{"1", "3"}, {"1", "4"}]


def test_streams_read_tables_of_one_and_many_files(spark, scratch_dir):
    table = lines_frame(spark, FIRST + LATER + [line("C9", "2019-05-21", "A", "Mug", "10.00", -2, "7")] * 2)
    table.repartition(3).write.parquet(f"{scratch_dir}/many/shop_lines.parquet")
    os.makedirs(f"{scratch_dir}/one")
    pq.write_table(table.toArrow(), f"{scratch_dir}/one/shop_lines.parquet", coerce_timestamps="us")
    for folder in ("one", "many"):
        assert streams.streaming_cancellation_feed(spark, f"{scratch_dir}/{folder}").count() == 2
        clean = streams.streaming_clean_sales(spark, f"{scratch_dir}/{folder}")
        assert clean.count() == 3


def test_a_file_without_a_column_or_with_another_type_is_named(spark, scratch_dir):
    good = lines_frame(spark, FIRST)
    for name, bad in (("lacks", good.drop("price")), ("mistypes", good.withColumn("price", F.lit("cheap")))):
        path = f"{scratch_dir}/{name}"
        good.coalesce(1).write.parquet(path)
        bad.coalesce(1).write.mode("append").parquet(path)
        with pytest.raises(SchemaMismatch, match="price.*part-"):
            read_lines(spark, path)


def test_footers_are_read_by_tasks_and_other_accepted_types_are_converted(spark, scratch_dir):
    lines = lines_frame(spark, FIRST + LATER)

    def jobs_to_read(name, files):
        path = f"{scratch_dir}/{name}"
        lines.repartition(files, "transaction_no", "transaction_date").write.parquet(path)
        spark.sparkContext.setJobGroup(name, name)
        try:
            assert content(read_lines(spark, path)) == content(lines)
        finally:
            spark.sparkContext.setJobGroup("", "")
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    assert jobs_to_read("few", 1) == jobs_to_read("many", 40)
    other = lines.withColumn("quantity", F.col("quantity").cast("short")).withColumnRenamed("price", "unit_price")
    other.write.mode("append").parquet(f"{scratch_dir}/few")
    assert content(read_lines(spark, f"{scratch_dir}/few", {"unit_price": "price"})) == sorted(content(lines) * 2)


def test_days_before_the_cutoff_are_emitted_once_later_lines_arrive(spark, scratch_dir):
    delivered = [
        [line("1", "2019-11-29", "A", "Mug", "10.00", 2, "7")],
        [line("2", "2019-12-10", "A", "Mug", "10.00", 1, "7")],
        [line("3", "2019-11-28", "A", "Mug", "10.00", 1, "7")],  # behind the watermark by now
        [line("4", "2019-12-12", "A", "Mug", "10.00", 1, "7")],
    ]
    for delivery in delivered:
        lines_frame(spark, delivery).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        stream = streaming.lines_stream(spark, f"{scratch_dir}/landing")
        streaming.daily_revenue_watermarked(stream, f"{scratch_dir}/days", f"{scratch_dir}/state").awaitTermination()
    days = spark.read.parquet(f"{scratch_dir}/days").collect()
    assert [(str(d.transaction_date), float(d.revenue)) for d in days] == [("2019-11-29", 20.0)]

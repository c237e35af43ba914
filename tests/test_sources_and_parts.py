"""Loading and keeping tables, and the single metrics the KPI report combines."""

from __future__ import annotations

import os

import pytest

from basketry.operators import cleaning, metrics
from basketry.schema import CLEAN_COLUMNS, RAW_COLUMNS
from basketry.sources.tables import load_sales, materialize_sales, read_table_lines
from support import data_dir


def _rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.mark.parametrize("scale", ["hand", "sf0.001"])
def test_single_metrics_equal_the_kpi_report(spark, hand, scale):
    raw = hand if scale == "hand" else read_table_lines(spark, data_dir(scale))
    sales = cleaning.clean_sales(raw)
    kpi = metrics.sales_kpi_report(sales).first().asDict()
    frequency = metrics.purchase_frequency(sales).first().asDict()
    repeat = metrics.repeat_purchase_rate(sales).first().asDict()
    days = metrics.average_days_between_purchases(sales).first().asDict()
    for name, value in {**frequency, **repeat, **days}.items():
        if isinstance(value, float):
            assert value == pytest.approx(kpi[name]), name
        else:
            assert value == kpi[name], name


def test_load_sales_maps_renamed_columns(spark, hand, scratch_dir):
    renames = {c: f"src_{c}" for c in RAW_COLUMNS}
    path = os.path.join(scratch_dir, "export.parquet")
    renamed = hand
    for c, s in renames.items():
        renamed = renamed.withColumnRenamed(c, s)
    renamed.write.parquet(path)
    loaded = load_sales(spark, path, columns={s: c for c, s in renames.items()})
    assert loaded.columns == list(RAW_COLUMNS)
    assert _rows(loaded, RAW_COLUMNS) == _rows(hand, RAW_COLUMNS)


def test_materialize_sales_round_trips(spark, hand, scratch_dir):
    sales = cleaning.clean_sales(hand)
    kept = materialize_sales(sales, os.path.join(scratch_dir, "clean"))
    assert _rows(kept, CLEAN_COLUMNS) == _rows(sales, CLEAN_COLUMNS)
    cached = materialize_sales(sales)
    assert cached.is_cached and cached.count() == sales.count()
    cached.unpersist()

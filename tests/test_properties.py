"""Properties that hold on any input lines, checked on generated ones, and plan checks."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketry.operators import cleaning, quality
from basketry.plans import reports
from support import line, lines_frame
from support import data_dir

# Small value domains, so generated lines repeat keys, collide and hold NULLs.
LINES = st.lists(
    st.builds(
        line,
        st.sampled_from(["1", "2", "3", "C4", None]),
        st.sampled_from(["2019-01-07", "2019-02-11", "2019-11-30", "2019-12-03", None]),
        st.sampled_from(["A", "B", "C", None]),
        st.sampled_from(["Mug", "Tea"]),
        st.sampled_from(["1.00", "2.50", None]),
        st.sampled_from([-1, 0, 1, 2, None]),
        st.sampled_from(["1", "2", "0", None]),
        st.sampled_from(["United Kingdom", "France", None]),
        st.sampled_from([dt.datetime(2019, 12, 15), dt.datetime(2019, 12, 16)]),
    ),
    min_size=1,
    max_size=25,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@SETTINGS
@given(rows=LINES)
def test_audit_and_cleaning_properties(spark, rows):
    raw = lines_frame(spark, rows)
    kept = cleaning.deduplicate_lines(raw)
    assert quality.duplicate_rows(raw).count() + kept.count() == len(rows)
    assert _rows(cleaning.deduplicate_lines(kept)) == _rows(kept)
    assert quality.cancelled_strict(raw).exceptAll(quality.cancelled_any(raw)).count() == 0
    assert _rows(cleaning.clean_sales(raw.repartition(5))) == _rows(cleaning.clean_sales(raw))


SORTED = {
    "monthly_sales_trend": lambda r: r.year_month,
    "sales_by_weekday": lambda r: (-r.number_of_transactions, -r.revenue),
    "sales_by_day_of_month": lambda r: (-r.revenue, -r.number_of_transactions),
    "rfm_segment_sizes": lambda r: (-r.customer_count, r.rfm_segment),
}


@pytest.mark.parametrize("name", sorted(SORTED))
def test_sorted_reports_come_in_order(spark, name):
    rows = getattr(reports, name)(spark, data_dir("sf0.001")).collect()
    keys = [SORTED[name](r) for r in rows]
    assert keys == sorted(keys)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
NOT_PYTHON = (
    "monthly_kpis",
    "customer_segments",
    "customer_profile",
    "cohort_retention",
    "cross_sell_recommendations",
    "data_quality_audit",
    "sales_kpi_report",
    "product_sales_ranking",
)


@pytest.mark.parametrize("name", NOT_PYTHON)
def test_reports_run_without_python_functions(spark, capsys, name):
    getattr(reports, name)(spark, data_dir("sf0.001")).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan
    assert not any(node in plan for node in PYTHON_NODES), plan

"""Known answers on fourteen hand-made lines."""

from __future__ import annotations

from decimal import Decimal

import pytest

from basketry.operators import cleaning, cohorts, metrics, quality, rfm, trends


@pytest.fixture()
def sales(hand):
    return cleaning.clean_sales(hand)


def test_audits(hand):
    audit = quality.data_quality_audit(hand).first().asDict()
    assert audit["total_records"] == 14
    assert all(audit[f"null_{c}"] == 0 for c in ("transaction_no", "price", "customer_no", "country"))
    assert audit["placeholder_customers"] == 1
    assert str(audit["min_date"]) == "2019-01-07" and str(audit["max_date"]) == "2019-12-01"
    assert audit["min_price"] == Decimal("5.00") and audit["min_quantity"] == -5
    assert audit["cancelled_strict"] == 1 and audit["cancelled_any"] == 1
    assert audit["duplicate_surplus"] == 1
    assert quality.duplicate_rows(hand).count() == 1


def test_clean_rows(sales):
    assert sales.count() == 10
    assert set(sales.columns) >= {"amount", "year_month", "day_of_week"}


def test_order_metrics(sales):
    aov = metrics.average_order_value(sales).first()
    assert aov.total_revenue == Decimal("260.00") and aov.total_transactions == 7
    assert aov.average_order_value == pytest.approx(260 / 7)
    kpi = metrics.sales_kpi_report(sales).first()
    assert kpi.total_customers == 4 and kpi.purchase_frequency == 1
    assert kpi.purchase_frequency_exact == pytest.approx(1.75)
    assert kpi.repeat_customers == 2 and kpi.repeat_purchase_rate_text == "50.00%"
    assert kpi.average_days_between_purchases == pytest.approx(120.0)
    rates = {r.customer_no: r.average_purchase_rate for r in metrics.customer_purchase_intervals(sales).collect()}
    assert rates == {"1": 30.0, "2": 210.0}


def test_monthly_trend(sales):
    rows = [tuple(r) for r in trends.monthly_sales_trend(sales).select(
        "year_month", "revenue", "revenue_change_text", "revenue_rank").collect()]
    assert rows == [
        ("2019-01", Decimal("95.00"), None, 2),
        ("2019-03", Decimal("35.00"), "-63.16%", 3),
        ("2019-08", Decimal("30.00"), "-14.29%", 4),
        ("2019-11", Decimal("100.00"), "233.33%", 1),
    ]


def test_weekday_and_day_of_month(sales):
    weekday = [tuple(r) for r in trends.sales_by_weekday(sales).collect()]
    assert weekday == [
        ("Mon", 3, Decimal("105.00")),
        ("Fri", 2, Decimal("35.00")),
        ("Sat", 1, Decimal("100.00")),
        ("Thu", 1, Decimal("20.00")),
    ]
    days = [(r.day_of_month, r.revenue, r.number_of_transactions) for r in trends.sales_by_day_of_month(sales).collect()]
    assert days == [
        (30, Decimal("100.00"), 1),
        (7, Decimal("75.00"), 2),
        (8, Decimal("35.00"), 2),
        (5, Decimal("30.00"), 1),
        (17, Decimal("20.00"), 1),
    ]


def test_cohort_retention(sales):
    rows = {
        (r.opening_period, r.retention_month): (r.opening_customers, r.retention_rate_text)
        for r in cohorts.cohort_retention(sales).collect()
    }
    assert rows == {
        ("2019-01", "2019-01"): (2, "100.00%"),
        ("2019-01", "2019-03"): (2, "50.00%"),
        ("2019-01", "2019-08"): (2, "50.00%"),
        ("2019-03", "2019-03"): (1, "100.00%"),
        ("2019-11", "2019-11"): (1, "100.00%"),
    }


def test_rfm_segments(sales):
    seg = {
        r.customer_no: (r.recency, r.frequency, r.monetary, r.rfm_code, r.rfm_segment)
        for r in rfm.customer_segmentation(sales).collect()
    }
    assert seg == {
        "0": (267, 1, Decimal("15.00"), "111", "Lost"),
        "1": (267, 3, Decimal("75.00"), "132", "Lost"),
        "2": (117, 2, Decimal("70.00"), "221", "Undefined"),
        "3": (0, 1, Decimal("100.00"), "313", "Big Spenders"),
    }
    sizes = [tuple(r) for r in rfm.rfm_segment_sizes(rfm.customer_segmentation(sales)).select(
        "rfm_segment", "customer_count", "proportion_text").collect()]
    assert sizes == [("Lost", 2, "50.00%"), ("Big Spenders", 1, "25.00%"), ("Undefined", 1, "25.00%")]


def test_lines_are_dealt_out_by_key_before_they_are_sorted(hand):
    """Sorting before the shuffle would take as much memory as an input file unpacks to."""
    plan = cleaning.deduplicate_lines(hand)._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert len(plan) == 2
    assert "Sort" in plan[0] and "Sort" not in plan[1]

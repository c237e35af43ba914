"""Cancelled units, restated months, price periods and repaired values, against plain loops over made-up lines."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from basketry.operators import cleaning, prices, restatements
from basketry.plans import reports
from basketry.sources.tables import read_table_lines
from support import data_dir, line, lines_frame


def plain_net(rows):
    """Cancelled units of each sale, by taking units one cancellation after another."""
    first = {}
    for r in sorted(rows, key=lambda r: tuple((r[i] is not None, r[i]) for i in (1, 4, 6, 7, 3))):
        first.setdefault((r[0], r[2], r[5]), r)
    sales = [[r, 0] for r in first.values() if r[5] is not None and r[5] > 0]
    cancelled = [r for r in first.values() if r[0] and "c" in r[0].lower() and r[5] is not None and r[5] <= 0]
    for c in sorted((c for c in cancelled if None not in (c[1], c[2], c[6])), key=lambda c: c[1]):
        units = -c[5]
        fits = [s for s in sales if s[0][1] and s[0][1] <= c[1] and (s[0][2], s[0][6]) == (c[2], c[6])]
        for s in sorted(fits, key=lambda s: (s[0][1], s[0][0] is not None, s[0][0] or "", s[0][5]), reverse=True):
            take = min(units, s[0][5] - s[1])
            s[1] += take
            units -= take
    in_scope = lambda r: r[1] is not None and r[1] < date(2019, 12, 1) and r[7] == "United Kingdom"
    return {(r[0], r[2], r[5]): taken for r, taken in sales if in_scope(r)}


def test_a_late_line_that_replaces_another_restates_both_months(spark):
    at = lambda text: datetime.fromisoformat(text)
    rows = [
        line("1", "2019-02-05", "A", "Mug", "10.00", 1, "1", loaded=at("2019-02-06")),
        line("2", "2019-02-07", "A", "Mug", "5.00", 2, "1", loaded=at("2019-03-01")),  # at midnight: not known to the report of that day
        line("1", "2019-01-31", "A", "Mug", "8.00", 1, "1", loaded=at("2019-04-10")),  # an earlier date takes the first line's place
        line("3", "2019-04-30", "A", "Mug", None, 1, "1", loaded=at("2019-04-30T23:59:59")),
    ]
    found = {(r.year_month, str(r.reported_on)): tuple(r)[2:] for r in restatements.revenue_restatements(lines_frame(spark, rows)).collect()}
    money = lambda text: Decimal(text)
    assert found == {
        ("2019-01", "2019-05-01"): (money("8.00"), None, 1.0),
        ("2019-02", "2019-03-01"): (money("10.00"), None, 1.0),
        ("2019-02", "2019-04-01"): (money("20.00"), money("10.00"), 2.0),
        ("2019-02", "2019-05-01"): (money("10.00"), money("-10.00"), 1.0),
        ("2019-04", "2019-05-01"): (money("0.00"), None, None),
    }


def test_last_restatement_is_the_revenue_of_all_lines(spark):
    tables = data_dir("sf0.001")
    latest = {r.year_month: r.revenue for r in reports.revenue_restatements(spark, tables).orderBy("reported_on").collect()}
    both = read_table_lines(spark, tables).unionByName(read_table_lines(spark, tables, "shop_line_updates"))
    clean = cleaning.clean_sales(both).groupBy("year_month").agg({"amount": "sum"})
    assert latest == {r[0]: r[1] for r in clean.collect()}


def test_discounts_do_not_start_a_price_period(spark):
    sold = lambda no, day, price, quantity=1: line(no, day, "A", "Mug", price, quantity, "1")
    rows = [
        sold("1", "2019-01-02", "4.00"),
        sold("2", "2019-01-03", "4.00"),
        sold("3", "2019-01-04", "3.00", 10),
        sold("4", "2019-03-01", "4.00"),
        sold("5", "2019-03-02", "3.50"),  # as many lines as 4.00, which is higher
        sold("6", "2019-04-01", "5.00"),
        sold("7", "2019-05-01", "4.00"),
        sold("8", "2019-05-02", None),
    ]
    found = prices.product_price_history(cleaning.clean_sales(lines_frame(spark, rows))).orderBy("period_no").collect()
    assert [(str(r.usual_price), r.previous_price and str(r.previous_price), str(r.first_date), str(r.last_date)) for r in found] == [
        ("4.00", None, "2019-01-02", "2019-03-02"),
        ("5.00", "4.00", "2019-04-01", "2019-04-01"),
        ("4.00", "5.00", "2019-05-01", "2019-05-01"),
    ]
    assert [(r.line_count, r.discounted_lines, str(r.discount_value)) for r in found] == [(5, 2, "10.50"), (1, 0, "0.00"), (1, 0, "0.00")]

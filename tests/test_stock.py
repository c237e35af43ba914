"""The stock forecast costs less than simple levels do, and never looks ahead."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators import cleaning
from basketry.operators.stock import product_stock_forecast
from basketry.plans.reports import clean_lines
from support import data_dir, line, lines_frame


def cost(sold, level):
    """A missing unit costs nine times as much as one too many."""
    return np.where(sold > level, 9 * (sold - level), level - sold).sum()


def test_levels_cost_less_than_recent_sales_or_one_level_for_all(spark):
    found = product_stock_forecast(clean_lines(spark, data_dir("sf0.01"))).toPandas()
    forecast = cost(found.sold_units, found.stock_units)
    assert forecast < cost(found.sold_units, found.recent_units)
    assert forecast < min(cost(found.sold_units, level) for level in found.sold_units.unique())
    assert 0.05 < (found.sold_units > found.stock_units).mean() < 0.15
    assert (found.stock_units >= 0).all()


def test_periods_and_later_sales(spark):
    rows = [
        line("1", "2019-06-30", "A", "Mug", "1.00", 5, "1"),
        line("2", "2019-06-03", "A", "Mug", "1.00", 2, "1"),  # first of the 28 days up to June 30
        line("3", "2019-06-02", "A", "Mug", "1.00", 40, "1"),
        line("4", "2019-07-01", "A", "Mug", "1.00", 3, "1"),
        line("5", "2019-07-28", "A", "Mug", "1.00", 4, "1"),
        line("6", "2019-07-29", "A", "Mug", "1.00", 90, "1"),
        line("7", "2018-01-05", "B", "Tea", "1.00", 9, "1"),
        line("8", "2019-07-01", "C", "Lamp", "1.00", 9, "1"),
        line("9", "2019-06-30", None, "Lamp", "1.00", 9, "1"),
    ]
    sales = cleaning.clean_sales(lines_frame(spark, rows))
    found = {r.product_no: r for r in product_stock_forecast(sales, "2019-06-30").collect()}
    assert {p: (r.recent_units, r.sold_units) for p, r in found.items()} == {"A": (7, 7), "B": (0, 0)}
    known = product_stock_forecast(sales.where(F.col("transaction_date") <= "2019-06-30"), "2019-06-30").collect()
    assert {r.product_no: r.stock_units for r in known} == {p: pytest.approx(r.stock_units) for p, r in found.items()}


def test_no_sales(spark):
    assert product_stock_forecast(cleaning.clean_sales(lines_frame(spark, []))).count() == 0

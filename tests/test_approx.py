"""The approximate reports stay within their stated bounds of the exact answers."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketry.operators import approx, rfm
from basketry.operators.cleaning import clean_sales
from basketry.operators.metrics import transaction_totals
from basketry.plans import reports

SCALES = ("sf0.01", "odd")


def _tables(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="module", params=SCALES)
def sales(request, spark):
    return reports.clean_lines(spark, _tables(request.param)).cache()


def test_customers_by_month_within_error(sales):
    got = approx.approx_customers_by_month(sales).toPandas().set_index("year_month")
    exact = (
        sales.groupBy("year_month")
        .agg(
            F.countDistinct("customer_no").alias("customers"),
            F.countDistinct("transaction_no").alias("transactions"),
            F.sum("amount").alias("exact_revenue"),
        )
        .toPandas()
        .set_index("year_month")
    )
    assert sorted(got.index) == sorted(exact.index)
    both = got.join(exact)
    for est, ex in (("estimated_customers", "customers"), ("estimated_transactions", "transactions")):
        assert ((both[est] - both[ex]).abs() <= 0.05 * both[ex]).all()
        small = both[both[ex] <= 100]
        assert (small[est] == small[ex]).all()
    assert (both["revenue"] == both["exact_revenue"]).all()


def test_purchase_value_quantiles_are_values_within_rank_error(sales):
    got = approx.approx_purchase_value_quantiles(sales).toPandas().set_index("year_month")
    values = (
        transaction_totals(sales)
        .filter(F.col("transaction_amount").isNotNull())
        .select(F.date_format("transaction_date", "yyyy-MM").alias("year_month"), "transaction_amount")
        .toPandas()
    )
    groups = dict(tuple(values.groupby("year_month")))
    assert sorted(got.index) == sorted(groups)
    for month, row in got.iterrows():
        month_values = groups[month]["transaction_amount"]
        n = len(month_values)
        assert row["purchases"] == n
        for q, col in ((0.5, "median_value"), (0.9, "p90_value")):
            v = row[col]
            assert (month_values == v).any()
            assert (month_values < v).sum() <= q * n + 0.01 * n
            assert (month_values <= v).sum() >= q * n - 0.01 * n


def test_top_products_report_every_heavy_product(sales):
    got = approx.approx_top_products(sales).toPandas().set_index("product_no")
    known = sales.filter(F.col("product_no").isNotNull())
    total = known.count()
    exact = known.groupBy("product_no").count().toPandas().set_index("product_no")["count"]
    heavy = set(exact[exact >= 0.01 * total].index)
    assert heavy <= set(got.index)
    assert all(exact[p] >= (0.01 - 0.001) * total for p in got.index)
    assert (got["total_lines"] == total).all()
    for p, row in got.iterrows():
        assert abs(row["estimated_lines"] - exact[p]) <= 0.001 * total
        assert row["estimated_share"] == pytest.approx(row["estimated_lines"] / total)


def _near_cut(rank: float) -> bool:
    return any(abs(rank - c) <= 0.01 for c in rfm.RANK_CUTS)


def test_rfm_scores_differ_only_near_cuts(sales):
    got = approx.approx_rfm_scores(sales).toPandas()
    exact = rfm.customer_segmentation(sales).toPandas()
    assert len(got) == len(exact)
    merged = got.merge(exact, on="customer_no", how="outer", suffixes=("", "_exact"), indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged["recency_score"] == merged["recency_score_exact"]).all()
    for measure in ("frequency", "monetary"):
        off = merged[merged[f"{measure}_score"] != merged[f"{measure}_score_exact"]]
        assert ((off[f"{measure}_score"] - off[f"{measure}_score_exact"]).abs() == 1).all()
        assert off[f"{measure}_percent_rank"].map(_near_cut).all(), off
    codes = merged["recency_score"].astype(str) + merged["frequency_score"].astype(str) + merged["monetary_score"].astype(str)
    assert (codes == merged["rfm_code"]).all()
    same = merged[merged["rfm_code"] == merged["rfm_code_exact"]]
    assert (same["rfm_segment"] == same["rfm_segment_exact"]).all()


def test_sampled_baskets_keep_whole_transactions(sales):
    sample = approx.sample_baskets(sales, 0.3)
    kept = sample.select("transaction_no").distinct()
    whole = sales.join(kept, "transaction_no", "left_semi")
    assert sample.count() == whole.count()
    again = approx.sample_baskets(sales, 0.3).select("transaction_no").distinct()
    assert kept.exceptAll(again).count() == 0 and again.exceptAll(kept).count() == 0
    share = kept.count() / sales.filter(F.col("transaction_no").isNotNull()).select("transaction_no").distinct().count()
    assert 0.2 < share < 0.4


def test_rfm_scores_exact_on_small_input(hand):
    # At a few customers the sketches hold every value, so the scores are exact.
    small = clean_sales(hand)
    got = approx.approx_rfm_scores(small).toPandas().sort_values("customer_no").reset_index(drop=True)
    exact = rfm.customer_segmentation(small).toPandas().sort_values("customer_no").reset_index(drop=True)
    for col in ("customer_no", "recency_score", "frequency_score", "monetary_score", "rfm_code", "rfm_segment"):
        assert list(got[col]) == list(exact[col])

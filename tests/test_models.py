"""Predictive reports: brute-force checks, exact fits and held-out accuracy."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from basketry.operators import cleaning, models
from basketry.operators.cohorts import first_purchase_month
from basketry.operators.rfm import rfm_metrics
from basketry.sources.tables import read_table_lines
from support import data_dir, line, lines_frame


@pytest.fixture(scope="module")
def sales(spark):
    return cleaning.clean_sales(read_table_lines(spark, data_dir("sf0.01"))).cache()


def _monthly(spark, values, start_year, start_month):
    rows = []
    for i, v in enumerate(values):
        year, month = divmod(start_month - 1 + i, 12)
        rows.append((f"{start_year + year:04d}-{month + 1:02d}", Decimal(v)))
    return spark.createDataFrame(rows, "year_month string, amount decimal(23,2)")


def test_forecast_reproduces_an_exact_line_across_a_year_end(spark):
    # Revenue 100, 110, ..., 150 from August 2019; a straight line fits exactly.
    sales = _monthly(spark, [100 + 10 * i for i in range(6)], 2019, 8)
    rows = models.monthly_revenue_forecast(sales, horizon=3).collect()
    assert [r.year_month for r in rows] == [
        "2019-08", "2019-09", "2019-10", "2019-11", "2019-12", "2020-01", "2020-02", "2020-03", "2020-04"
    ]
    assert [r.is_forecast for r in rows] == [False] * 6 + [True] * 3
    assert [r.trend_revenue for r in rows] == pytest.approx([100 + 10 * i for i in range(9)])
    assert all(r.revenue is None for r in rows[6:])
    # No residual: the interval closes on the line.
    assert [r.upper_95 - r.lower_95 for r in rows] == pytest.approx([0.0] * 9, abs=1e-6)


def test_forecast_sums_the_sales_once(spark, scratch_dir):
    _monthly(spark, [100, 120, 110, 150], 2019, 8).write.parquet(f"{scratch_dir}/sales")
    report = models.monthly_revenue_forecast(spark.read.parquet(f"{scratch_dir}/sales"))
    assert report.count() == 7 and not report.inputFiles()


def test_forecast_interval_widens_away_from_the_data(spark):
    sales = _monthly(spark, [100, 130, 90, 160, 120, 170, 140], 2019, 1)
    rows = models.monthly_revenue_forecast(sales, horizon=2).collect()
    widths = [r.upper_95 - r.lower_95 for r in rows]
    assert widths[-1] > widths[-2] > widths[-3] > 0
    ys = np.array([100, 130, 90, 160, 120, 170, 140], dtype=float)
    slope, intercept = np.polyfit(np.arange(7, dtype=float), ys, 1)
    assert rows[8].trend_revenue == pytest.approx(intercept + slope * 8)


def test_forecast_with_a_month_of_unpriced_lines_stays_actual(spark):
    # A month whose only line has no price has a NULL revenue but is not a forecast.
    sales = spark.createDataFrame(
        [("2019-01", Decimal(10)), ("2019-02", None), ("2019-03", Decimal(30))], "year_month string, amount decimal(23,2)"
    )
    rows = models.monthly_revenue_forecast(sales, horizon=1).collect()
    assert [(r.year_month, r.is_forecast) for r in rows] == [
        ("2019-01", False), ("2019-02", False), ("2019-03", False), ("2019-04", True)
    ]


def test_clusters_assign_each_customer_to_its_nearest_centre(sales):
    metrics = models.known_customers(rfm_metrics(sales))
    model = models.fit_rfm_clusters(metrics, k=4)
    scored = model.transform(models._cluster_inputs(metrics)).select(
        vector_to_array("features").alias("f"), "_cluster"
    ).toPandas()
    centres = np.array(model.stages[-1].clusterCenters())
    points = np.vstack(scored["f"].to_numpy())
    distances = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    nearest = distances.min(axis=1)
    chosen = distances[np.arange(len(points)), scored["_cluster"].to_numpy()]
    assert np.allclose(chosen, nearest)


def test_cluster_report_covers_every_known_customer_once(sales):
    report = models.rfm_clusters(sales, k=4).toPandas()
    known = models.known_customers(rfm_metrics(sales)).select("customer_no").toPandas()
    assert sorted(report["customer_no"]) == sorted(known["customer_no"])
    assert set(report["cluster"]) <= {1, 2, 3, 4}
    sizes = report.groupby("cluster")["customer_no"].count()
    assert (report["cluster_customers"] == report["cluster"].map(sizes)).all()
    means = report.groupby("cluster")["recency"].mean()
    assert np.allclose(report["cluster_mean_recency"], report["cluster"].map(means))


def test_churn_features_match_rfm_and_probabilities_are_valid(sales):
    report = models.churn_prediction(sales).toPandas()
    metrics = models.known_customers(rfm_metrics(sales)).toPandas()
    merged = report.merge(metrics, on="customer_no", suffixes=("", "_rfm"))
    assert len(report) == len(metrics) == len(merged)
    assert (merged["recency"] == merged["recency_rfm"]).all()
    assert (merged["frequency"] == merged["frequency_rfm"]).all()
    assert (merged["monetary"] == merged["monetary_rfm"]).all()
    assert report["churn_probability"].between(0, 1).all()
    assert (report["predicted_churn"] == (report["churn_probability"] >= 0.5)).all()


def test_lifetime_values_follow_from_every_customers_purchases(sales):
    report = {r.customer_no: r for r in models.customer_lifetime_value(sales).collect()}
    rows = {r.customer_no: r for r in rfm_metrics(sales).collect() if r.customer_no is not None}
    assert report.keys() == rows.keys() and models.PLACEHOLDER_CUSTOMER in rows
    first = {r.customer_no: r.first_purchase_date for r in first_purchase_month(sales).collect()}
    as_of = max(r.last_active_date for r in rows.values())
    for customer, r in report.items():
        known = rows[customer]
        per_year = known.frequency * 365 / max((as_of - first[customer]).days, 90)
        assert r.purchases_per_year == pytest.approx(per_year)
        assert 0 <= r.churn_probability <= 1
        if known.monetary is None:
            assert r.average_order_value is None and r.expected_spend is None
        else:
            value = float(known.monetary) / known.frequency
            assert r.average_order_value == pytest.approx(value)
            assert r.expected_spend == pytest.approx((1 - r.churn_probability) * per_year * value)
    assert len({round(r.churn_probability, 6) for r in report.values()}) > 10


def test_lifetime_values_where_nothing_can_be_learnt(spark):
    day = lambda n: line(str(n), "2019-05-20", "A", "Mug", "10.00", 2, str(n))
    new = models.customer_lifetime_value(cleaning.clean_sales(lines_frame(spark, [day(1), day(2)]))).collect()
    assert [(r.average_order_value, r.churn_probability) for r in new] == [(20.0, 0.5)] * 2
    assert models.customer_lifetime_value(cleaning.clean_sales(lines_frame(spark, []))).count() == 0


def test_churn_probabilities_are_calibrated_on_held_out_customers(sales):
    training = models.churn_training_set(sales).checkpoint()
    held_out = models.in_hash_fraction("customer_no", 0.5, 3)
    scored = models.fit_churn_model(training.where(~held_out)).transform(training.where(held_out))
    rows = sorted((float(r._probability[1]), r.label) for r in scored.select("_probability", "label").collect())
    half = len(rows) // 2
    for part in (rows[:half], rows[half:]):
        predicted, actual = (sum(x) / len(part) for x in zip(*part))
        assert abs(predicted - actual) < 0.15, (predicted, actual, len(part))


def test_churn_model_beats_chance_on_held_out_customers(sales):
    training = models.churn_training_set(sales)
    labels = training.groupBy("label").count().collect()
    assert len(labels) == 2, "both churned and returning customers are needed"
    assert models.churn_holdout_auc(training) > 0.6


def _ratings(spark):
    # Made-up purchase counts: two groups of customers with their own products,
    # one customer who bought everything and one with a single product.
    rows = []
    for user in range(6):
        for item in range(4):
            if (user + item) % 3:
                rows.append((user, item, float(1 + (user * item) % 3)))
    for user in range(6, 12):
        for item in range(4, 9):
            if (user * item) % 4:
                rows.append((user, item, float(1 + (user + item) % 2)))
    rows += [(12, item, 1.0) for item in range(9)]
    rows.append((13, 8, 5.0))
    return spark.createDataFrame(rows, "user_id int, item_id int, purchases float")


def _brute_force_top(model, ratings, k):
    users = {r.id: np.array(r.features, dtype=float) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features, dtype=float) for r in model.itemFactors.collect()}
    bought = {}
    for r in ratings.collect():
        bought.setdefault(r.user_id, set()).add(r.item_id)
    expected = {}
    for user, u in users.items():
        scored = sorted(((-float(u @ v), item) for item, v in items.items() if item not in bought.get(user, set())))
        expected[user] = [item for _, item in scored[:k]]
    return expected


@pytest.mark.parametrize("block", [models.SCORE_BLOCK, 4, 1])
def test_recommendations_equal_brute_force_top_k_unbought(spark, monkeypatch, block):
    monkeypatch.setattr(models, "SCORE_BLOCK", block)
    ratings = _ratings(spark).cache()
    model = models.fit_recommender(ratings, rank=4, max_iter=5)
    got = {}
    for r in models.recommend_unbought(model, ratings, k=3).orderBy("user_id", "recommendation_rank").collect():
        got.setdefault(r.user_id, []).append(r.item_id)
    expected = _brute_force_top(model, ratings, 3)
    # The customer who bought everything has nothing left to recommend.
    assert 12 not in got and expected[12] == []
    assert got == {u: items for u, items in expected.items() if items}


def test_purchases_are_counted_once_for_the_recommender(spark, hand, scratch_dir, monkeypatch):
    cleaning.clean_sales(hand).write.parquet(f"{scratch_dir}/sales")
    read, number = [], models.dense_ids
    monkeypatch.setattr(models, "dense_ids", lambda keys, *names: read.append(keys.inputFiles()) or number(keys, *names))
    models.product_recommendations_collaborative(spark.read.parquet(f"{scratch_dir}/sales"), max_iter=1)
    assert read == [[], []]


def test_collaborative_report_names_real_customers_and_unbought_products(sales):
    report = models.product_recommendations_collaborative(sales, k=5, max_iter=3)
    bought = models.purchase_counts(sales).select("customer_no", "product_no")
    assert report.join(bought, ["customer_no", "product_no"]).count() == 0
    per_customer = report.groupBy("customer_no").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("product_no").alias("d"), F.max("recommendation_rank").alias("m")
    )
    assert per_customer.filter((F.col("n") != F.col("d")) | (F.col("m") > 5) | (F.col("n") != F.col("m"))).count() == 0
    assert report.filter(F.col("customer_no").isNull() | (F.col("customer_no") == "0")).count() == 0

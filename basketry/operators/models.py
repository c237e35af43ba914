"""Predictive reports on Spark MLlib: customer clusters, churn, collaborative
recommendations and a revenue forecast.

Model inputs are per-customer or per-month aggregates made with partial
aggregation, so a customer holding a large share of the lines costs one row
per task, not one task. Training data is written with `checkpoint()` to the
session's checkpoint folder before an iterative fit, so a lost executor
recomputes from that table rather than from the raw lines, and every pass of
the fit reads the same rows.

The NULL customer and the placeholder account stand for many unknown buyers;
they are left out of the customer models because no single person's behaviour
can be learnt or predicted for them.
"""

from __future__ import annotations

import math
import sys
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.columns import month_index
from basketry.functions.ranking import count_before
from basketry.operators.metrics import transaction_totals
from basketry.operators.rfm import rfm_metrics
from basketry.schema import PLACEHOLDER_CUSTOMER

# Users, and products, that are scored against each other in one task.
SCORE_BLOCK = 2048

# Two-sided 95% quantile of the standard normal, for forecast intervals.
Z_95 = 1.959963984540054


def known_customers(df: DataFrame) -> DataFrame:
    """Rows of identified customers: neither NULL nor the placeholder account."""
    return df.filter(F.col("customer_no").isNotNull() & (F.col("customer_no") != F.lit(PLACEHOLDER_CUSTOMER)))


def in_hash_fraction(key: Column | str, fraction: float, seed: int) -> Column:
    """True for a seeded-hash `fraction` of key values, the same on every run and retry."""
    cutoff = math.floor(fraction * 2**64) - 2**63
    return F.xxhash64(F.col(key) if isinstance(key, str) else key, F.lit(seed)) < F.lit(cutoff)


def _scaled_features(inputs: list[str]) -> list:
    return [
        VectorAssembler(inputCols=inputs, outputCol="_raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="_raw_features", outputCol="features", withMean=True, withStd=True),
    ]


# Customer clusters.

CLUSTER_INPUTS = ["_recency", "_log_frequency", "_log_monetary"]


def _cluster_inputs(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        "*",
        F.col("recency").cast("double").alias("_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("_log_frequency"),
        F.log1p(F.greatest(F.coalesce(F.col("monetary").cast("double"), F.lit(0.0)), F.lit(0.0))).alias(
            "_log_monetary"
        ),
    )


def fit_rfm_clusters(metrics: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 50) -> PipelineModel:
    """K-means over recency and log frequency and spend, each standardised.

    Spend and frequency are log-scaled because a few customers buy orders of
    magnitude more than the rest and would otherwise own clusters of their own.
    """
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="_cluster")
    return Pipeline(stages=_scaled_features(CLUSTER_INPUTS) + [kmeans]).fit(_cluster_inputs(metrics))


def cluster_order(model: PipelineModel) -> dict[int, int]:
    """Cluster numbers 1..k from most to least valuable centre.

    A centre's value is its standardised frequency plus spend minus recency;
    ties keep the model's order.
    """
    centres = model.stages[-1].clusterCenters()
    value = [(-c[0] + c[1] + c[2], i) for i, c in enumerate(centres)]
    ordered = sorted(value, key=lambda v: (-v[0], v[1]))
    return {i: n + 1 for n, (_, i) in enumerate(ordered)}


def rfm_clusters(
    sales: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 50, as_of: str | None = None
) -> DataFrame:
    """Every identified customer's RFM values and cluster, with the cluster's size and means.

    Cluster 1 holds the most valuable customers by `cluster_order`.
    """
    metrics = known_customers(rfm_metrics(sales, as_of)).checkpoint()
    model = fit_rfm_clusters(metrics, k, seed, max_iter)
    order = cluster_order(model)
    mapping = F.create_map(*[F.lit(x) for pair in sorted(order.items()) for x in pair])
    assigned = model.transform(_cluster_inputs(metrics)).select(
        "customer_no",
        "last_active_date",
        "recency",
        "frequency",
        "monetary",
        mapping[F.col("_cluster")].alias("cluster"),
    )
    profile = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("cluster_customers"),
        F.avg("recency").alias("cluster_mean_recency"),
        F.avg("frequency").alias("cluster_mean_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("cluster_mean_monetary"),
    )
    # At most k rows: safe to broadcast whatever the data size.
    return assigned.join(F.broadcast(profile), "cluster").select(
        "customer_no",
        "last_active_date",
        "recency",
        "frequency",
        "monetary",
        "cluster",
        "cluster_customers",
        "cluster_mean_recency",
        "cluster_mean_frequency",
        "cluster_mean_monetary",
    )


# Churn.

CHURN_INPUTS = [
    "_recency",
    "_log_frequency",
    "_log_monetary",
    "_tenure",
    "_recent_purchases",
    "_log_average_value",
]


def customer_features(sales: DataFrame, as_of, window_days: int = 90, of=known_customers) -> DataFrame:
    """Purchase features of each customer from purchases on or before `as_of`.

    `of` chooses the customers' rows; by default those of identified ones.

    `recent_purchases` counts purchases in the `window_days` days up to `as_of`.
    """
    day = F.lit(as_of).cast("date")
    purchases = of(transaction_totals(sales)).filter(F.col("transaction_date") <= day)
    per_customer = purchases.groupBy("customer_no").agg(
        F.min("transaction_date").alias("first_purchase_date"),
        F.max("transaction_date").alias("last_active_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("transaction_amount").alias("monetary"),
        F.count_if(F.col("transaction_date") > F.date_sub(day, window_days)).alias("recent_purchases"),
    )
    spend = F.greatest(F.coalesce(F.col("monetary").cast("double"), F.lit(0.0)), F.lit(0.0))
    return per_customer.select(
        "customer_no",
        F.datediff(day, "last_active_date").alias("recency"),
        "frequency",
        "monetary",
        F.datediff(day, "first_purchase_date").alias("tenure_days"),
        "recent_purchases",
        F.datediff(day, "last_active_date").cast("double").alias("_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("_log_frequency"),
        F.log1p(spend).alias("_log_monetary"),
        F.datediff(day, "first_purchase_date").cast("double").alias("_tenure"),
        F.col("recent_purchases").cast("double").alias("_recent_purchases"),
        F.log1p(spend / F.col("frequency")).alias("_log_average_value"),
    )


def churn_training_set(sales: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Features as of `horizon_days` before the last sales date, labelled 1.0 for
    customers who bought nothing after that date (churned) and 0.0 otherwise."""
    last = sales.agg(F.max("transaction_date")).first()[0]
    if last is None:
        raise ValueError("sales hold no dated line")
    cutoff = last - timedelta(days=horizon_days)
    features = customer_features(sales, cutoff)
    returned = (
        known_customers(sales)
        .filter(F.col("transaction_date") > F.lit(cutoff))
        .select("customer_no")
        .distinct()
        .withColumn("_returned", F.lit(True))
    )
    return features.join(returned, "customer_no", "left").withColumn(
        "label", F.when(F.col("_returned"), F.lit(0.0)).otherwise(F.lit(1.0))
    ).drop("_returned")


def fit_churn_model(training: DataFrame, reg_param: float = 0.01, max_iter: int = 100) -> PipelineModel:
    """Logistic regression of churn on the standardised purchase features."""
    regression = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter, probabilityCol="_probability"
    )
    return Pipeline(stages=_scaled_features(CHURN_INPUTS) + [regression]).fit(training)


def churn_holdout_auc(training: DataFrame, holdout_fraction: float = 0.2, seed: int = 7) -> float:
    """Area under the ROC curve on a held-out hash share of customers."""
    data = training.withColumn("_holdout", in_hash_fraction("customer_no", holdout_fraction, seed)).checkpoint()
    model = fit_churn_model(data.filter(~F.col("_holdout")))
    scored = model.transform(data.filter(F.col("_holdout")))
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return evaluator.evaluate(scored)


def churn_prediction(sales: DataFrame, horizon_days: int = 90, threshold: float = 0.5) -> DataFrame:
    """Probability that each identified customer buys nothing in the `horizon_days`
    after the last sales date.

    The model learns from the same question asked `horizon_days` earlier, whose
    answer the data holds; it then scores features as of the last sales date.
    """
    training = churn_training_set(sales, horizon_days).checkpoint()
    model = fit_churn_model(training)
    last = sales.agg(F.max("transaction_date")).first()[0]
    current = customer_features(sales, last)
    scored = model.transform(current)
    probability = vector_to_array(F.col("_probability"))[1]
    return scored.select(
        "customer_no",
        "recency",
        "frequency",
        "monetary",
        "tenure_days",
        "recent_purchases",
        probability.alias("churn_probability"),
        (probability >= F.lit(threshold)).alias("predicted_churn"),
    )


def customer_lifetime_value(sales: DataFrame, horizon_days: int = 90, min_observed_days: int = 90) -> DataFrame:
    """Expected spend of each customer over the next year.

    It is the customer's yearly number of purchases, times their average value,
    times the chance that they come back within `horizon_days`. That chance is
    learnt by `fit_churn_model` from identified customers, and estimated for
    every customer with a number, also new ones and the placeholder account.
    Where past purchases can't teach it, because all customers came back, none
    did, or all are new, everyone gets the customers' average with one more
    customer counted on each side.

    A customer is observed from their first purchase on, but for at least
    `min_observed_days`, so that new customers aren't overrated. The average
    order value and the expected spend are NULL if all amounts are NULL.
    """
    sales = sales.select("transaction_no", "transaction_date", "customer_no", "amount").checkpoint()  # read for each date
    last = sales.agg(F.max("transaction_date")).first()[0]
    schema = "customer_no string, average_order_value double, purchases_per_year double, churn_probability double, expected_spend double"
    if last is None:
        return sales.sparkSession.createDataFrame([], schema)
    training = churn_training_set(sales, horizon_days).checkpoint()
    customers, churned = training.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    current = customer_features(sales, last, of=lambda df: df.where(F.col("customer_no").isNotNull()))
    if 0 < churned < customers:
        scored = fit_churn_model(training).transform(current)
        churn = vector_to_array(F.col("_probability"))[1]
    else:
        scored, churn = current, F.lit((churned + 1) / (customers + 2))
    value = F.col("monetary").cast("double") / F.col("frequency")
    per_year = F.col("frequency") * 365 / F.greatest("tenure_days", F.lit(min_observed_days))
    return scored.select(
        "customer_no", value.alias("average_order_value"), per_year.alias("purchases_per_year"), churn.alias("churn_probability")
    ).withColumn("expected_spend", (1 - F.col("churn_probability")) * F.col("purchases_per_year") * F.col("average_order_value"))


# Collaborative recommendations.


def dense_ids(keys: DataFrame, key: str, id_col: str) -> DataFrame:
    """Number the distinct non-NULL values of `key` 0..n-1 in value order, as int.

    The numbers are dense ranks computed in parallel (see
    `basketry.functions.ranking`), so they are the same on every run and
    retry; the table is checkpointed because the fit and the scoring both
    read it.
    """
    distinct = keys.select(key).filter(F.col(key).isNotNull()).distinct()
    numbered = count_before(distinct, key, "_id", distinct_values=True)
    return numbered.select(key, F.col("_id").cast("int").alias(id_col)).checkpoint()


def purchase_counts(sales: DataFrame) -> DataFrame:
    """Transactions of each identified customer holding each product."""
    lines = known_customers(sales).filter(F.col("product_no").isNotNull() & F.col("transaction_no").isNotNull())
    return lines.groupBy("customer_no", "product_no").agg(F.countDistinct("transaction_no").alias("purchases"))


def fit_recommender(
    ratings: DataFrame, rank: int = 16, reg_param: float = 0.1, alpha: float = 10.0, max_iter: int = 10, seed: int = 7
):
    """Implicit-feedback ALS: purchase counts are confidence that a customer likes a product."""
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        alpha=alpha,
        implicitPrefs=True,
        userCol="user_id",
        itemCol="item_id",
        ratingCol="purchases",
        coldStartStrategy="drop",
        nonnegative=False,
        seed=seed,
    )
    return als.fit(ratings)


def _top_unbought(users: pd.DataFrame, items: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best products of one product block for each user of one user block, without
    those in the user's `bought`; ties by item id."""
    items = items.sort_values("item_id")
    item_ids = items["item_id"].to_numpy()
    scores = np.stack(users["features"]).astype(np.float64) @ np.stack(items["features"]).astype(np.float64).T
    bought = users["bought"].explode().dropna().astype(np.int64)
    row_of = pd.Series(np.arange(len(users)), index=users.index)
    # A bought product of this block always has factors, as the fit has seen it.
    scores[row_of[bought.index].to_numpy(), np.searchsorted(item_ids, bought.to_numpy())] = -np.inf
    k = min(k, len(item_ids))
    least = np.partition(scores, len(item_ids) - k, axis=1)[:, len(item_ids) - k]
    user, item = np.nonzero((scores >= least[:, None]) & np.isfinite(scores))
    found = pd.DataFrame({"user_id": users["user_id"].to_numpy()[user], "item_id": item_ids[item], "score": scores[user, item]})
    return found.sort_values(["user_id", "score", "item_id"], ascending=[True, False, True]).groupby("user_id").head(k)


def recommend_unbought(model, ratings: DataFrame, k: int) -> DataFrame:
    """(user_id, item_id, recommendation_rank, score): each user's k best products not yet bought.

    Users and products are cut into blocks of `SCORE_BLOCK` by their dense ids,
    and each pair of blocks is scored by one task with one matrix product. It
    passes on k products for each user at most, and the best k of these remain.
    """
    # The scorer is sent by value, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    block = lambda column: F.floor(F.col(column) / SCORE_BLOCK).cast("int")
    items = model.itemFactors.select(F.col("id").alias("item_id"), "features", block("id").alias("item_block"))
    users = model.userFactors.select(F.col("id").alias("user_id"), "features", block("id").alias("user_block"))
    last_item, last_user = (blocks.agg(F.max(name)).first()[0] or 0 for blocks, name in ((items, "item_block"), (users, "user_block")))
    every = lambda last: F.explode(F.sequence(F.lit(0), F.lit(last)))
    bought = ratings.groupBy("user_id", block("item_id").alias("item_block")).agg(F.collect_set("item_id").alias("bought"))
    users = users.withColumn("item_block", every(last_item)).join(bought, ["user_id", "item_block"], "left")
    items = items.withColumn("user_block", every(last_user))

    def score(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if users.empty or items.empty:
            return pd.DataFrame({"user_id": [], "item_id": [], "score": []})
        return _top_unbought(users, items, k)

    keys = ["user_block", "item_block"]
    best = users.groupBy(*keys).cogroup(items.groupBy(*keys)).applyInPandas(score, "user_id int, item_id int, score double")
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "item_id")
    ranked = best.withColumn("recommendation_rank", F.row_number().over(order)).where(F.col("recommendation_rank") <= k)
    return ranked.select("user_id", "item_id", "recommendation_rank", "score")


def product_recommendations_collaborative(
    sales: DataFrame, k: int = 10, rank: int = 16, reg_param: float = 0.1, alpha: float = 10.0, max_iter: int = 10, seed: int = 7
) -> DataFrame:
    """For each identified customer, the k products they have not bought that
    customers with similar purchase histories buy, best first.

    Similarity is learnt by implicit-feedback ALS on purchase counts; a
    recommendation's score is the predicted preference.
    """
    counts = purchase_counts(sales).checkpoint()  # read for the customers, the products and the ratings
    customers = dense_ids(counts, "customer_no", "user_id")
    products = dense_ids(counts, "product_no", "item_id")
    ratings = (
        counts.join(customers, "customer_no")
        .join(products, "product_no")
        .select("user_id", "item_id", F.col("purchases").cast("float").alias("purchases"))
        .checkpoint()
    )
    model = fit_recommender(ratings, rank, reg_param, alpha, max_iter, seed)
    recommended = recommend_unbought(model, ratings, k)
    return (
        recommended.join(customers, "user_id")
        .join(products, "item_id")
        .select("customer_no", "recommendation_rank", "product_no", "score")
    )


# Revenue forecast.


def monthly_revenue_forecast(sales: DataFrame, horizon: int = 3) -> DataFrame:
    """Monthly revenue with a least-squares linear trend and `horizon` months forecast.

    Rows are the months with sales (actual revenue, fitted trend) followed by
    the next `horizon` calendar months after the last (forecast only). The 95%
    interval is that of a new observation under the fitted line with normal
    residuals: fit +- z * s * sqrt(1 + 1/n + (t - mean t)^2 / Sxx), where s is
    the residual standard error. It is NULL with fewer than three months.
    """
    months = sales.filter(F.col("year_month").isNotNull()).groupBy("year_month").agg(
        F.sum("amount").alias("revenue")
    ).checkpoint()  # a row for each month, read for the fit, its error and the report
    indexed = months.withColumn("_t", month_index("year_month").cast("double")).withColumn(
        "_y", F.col("revenue").cast("double")
    ).withColumn("_future", F.lit(False))
    fit = indexed.agg(
        F.regr_slope("_y", "_t").alias("slope"),
        F.regr_intercept("_y", "_t").alias("intercept"),
        F.regr_count("_y", "_t").alias("n"),
        F.regr_sxx("_y", "_t").alias("sxx"),
        F.regr_avgx("_y", "_t").alias("mean_t"),
        F.max("_t").alias("last_t"),
    ).first()
    n = fit["n"] or 0
    slope = fit["slope"] if fit["slope"] is not None else 0.0
    if fit["intercept"] is not None:
        intercept = fit["intercept"]
    elif n:
        intercept = indexed.agg(F.avg("_y")).first()[0]
    else:
        intercept = None
    trend = F.lit(intercept) + F.lit(slope) * F.col("_t") if intercept is not None else F.lit(None).cast("double")
    residual_se = None
    if n >= 3:
        sse = indexed.agg(F.sum(F.pow(F.col("_y") - trend, 2))).first()[0]
        residual_se = math.sqrt(sse / (n - 2))
    if residual_se is not None and fit["sxx"]:
        spread = F.lit(Z_95 * residual_se) * F.sqrt(
            F.lit(1.0 + 1.0 / n) + F.pow(F.col("_t") - F.lit(fit["mean_t"]), 2) / F.lit(fit["sxx"])
        )
    else:
        spread = F.lit(None).cast("double")
    spark = sales.sparkSession
    last_t = int(fit["last_t"]) if fit["last_t"] is not None else None
    future_t = [float(last_t + h) for h in range(1, horizon + 1)] if last_t is not None else []
    future = spark.createDataFrame([(t,) for t in future_t], "_t double").select(
        # month_index is year * 12 + month with month 1..12.
        F.date_format(
            F.make_date(
                ((F.col("_t") - 1) / 12).cast("int"), ((F.col("_t") - 1) % 12).cast("int") + 1, F.lit(1)
            ),
            "yyyy-MM",
        ).alias("year_month"),
        F.lit(None).cast(months.schema["revenue"].dataType).alias("revenue"),
        "_t",
        F.lit(True).alias("_future"),
    )
    rows = indexed.select("year_month", "revenue", "_t", "_future").unionByName(future)
    return rows.select(
        "year_month",
        "revenue",
        trend.alias("trend_revenue"),
        F.col("_future").alias("is_forecast"),
        (trend - spread).alias("lower_95"),
        (trend + spread).alias("upper_95"),
    ).orderBy("year_month")

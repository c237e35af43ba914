"""Approximate versions of the heavier reports, with stated error bounds.

Each operator trades exactness for fewer or smaller shuffles and says how far
its answer may be from the exact one:

- distinct customers and transactions per month come from HyperLogLog++
  sketches (`approx_count_distinct`), merged map-side, so no (month, customer)
  pairs are shuffled; only months small enough for the relative error to
  matter are recounted exactly, over their own lines;
- purchase-value quantiles per month come from Greenwald-Khanna summaries
  (`percentile_approx`), whose rank error is 1 / accuracy of the month's count
  and whose answers are always values of the data;
- frequent products are counted per product with a partial aggregate, which
  ships at most one row per product and task, so the counts are exact and
  trivially within any error bound;
- RFM frequency and monetary scores need only the two values where the percent
  rank crosses a cut point. One global `percentile_approx` pass finds them,
  instead of ranking every customer and joining the ranks back;
- cross-sell rules can be mined from a deterministic random sample of whole
  baskets, chosen by a seeded hash of the transaction number.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import year_month
from basketry.operators import basket, rfm
from basketry.operators.metrics import transaction_totals

# Sketch accuracy of percentile_approx: rank error at most count / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_customers_by_month(
    sales: DataFrame,
    relative_error: float = 0.05,
    exact_up_to: int = 100,
) -> DataFrame:
    """Estimated distinct customers and transactions per month, and exact revenue.

    The sketches run at a standard error of a quarter of `relative_error` (at
    least 1%, the finest Spark offers), so estimates sit within
    `relative_error` at four standard errors. Months whose estimate is at most
    twice `exact_up_to` are recounted exactly from their own lines, so small
    months, where a sketch's error would be a whole customer, are exact.
    """
    rsd = max(0.01, relative_error / 4)
    estimated = sales.groupBy("year_month").agg(
        F.approx_count_distinct("customer_no", rsd).alias("_customers"),
        F.approx_count_distinct("transaction_no", rsd).alias("_transactions"),
        F.sum("amount").alias("revenue"),
    )
    guard = 2 * exact_up_to
    small_months = estimated.filter(
        (F.col("_customers") <= guard) | (F.col("_transactions") <= guard)
    ).select("year_month")
    exact = (
        sales.join(small_months, "year_month", "left_semi")
        .groupBy("year_month")
        .agg(
            F.countDistinct("customer_no").alias("_exact_customers"),
            F.countDistinct("transaction_no").alias("_exact_transactions"),
        )
    )
    return estimated.join(exact, "year_month", "left").select(
        "year_month",
        F.coalesce("_exact_customers", "_customers").cast("double").alias("estimated_customers"),
        F.coalesce("_exact_transactions", "_transactions").cast("double").alias("estimated_transactions"),
        "revenue",
    )


def approx_purchase_value_quantiles(
    sales: DataFrame,
    quantiles: Sequence[float] = (0.5, 0.9),
    names: Sequence[str] = ("median_value", "p90_value"),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate quantiles of purchase value per month of the transaction date.

    A purchase is a (transaction, date, customer) of `transaction_totals`;
    NULL values are ignored and `purchases` is their exact count. Each answer
    is a purchase value of the month whose rank is within purchases / accuracy
    of the requested one.
    """
    purchases = transaction_totals(sales).filter(F.col("transaction_amount").isNotNull())
    per_month = purchases.groupBy(year_month("transaction_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.percentile_approx("transaction_amount", list(quantiles), accuracy).alias("_q"),
    )
    return per_month.select(
        "year_month",
        "purchases",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(names)],
    )


def approx_top_products(
    sales: DataFrame,
    min_share: float = 0.01,
    error: float = 0.001,
) -> DataFrame:
    """Products on at least `min_share` of all clean lines with a known product.

    Counts are taken per product with a map-side partial aggregate, so each
    task ships at most one row per product it saw: the cost of a sketch, with
    exact counts. `error` bounds how far below `min_share` a reported product
    may be; with exact counts, none below `min_share` is reported.
    """
    if not 0 <= error <= min_share:
        raise ValueError("error must lie between 0 and min_share")
    lines = sales.filter(F.col("product_no").isNotNull())
    counts = lines.groupBy("product_no").agg(F.count(F.lit(1)).alias("_lines"))
    total = lines.agg(F.count(F.lit(1))).scalar()
    share = Fraction(str(min_share))
    return counts.filter(
        F.col("_lines") * F.lit(share.denominator) >= total * F.lit(share.numerator)
    ).select(
        "product_no",
        F.col("_lines").cast("double").alias("estimated_lines"),
        (F.col("_lines").cast("double") / total.cast("double")).alias("estimated_share"),
        total.cast("long").alias("total_lines"),
    )


def _rank_needed(cut: float, customers: int, below_all: int) -> int:
    """Among non-NULL values, how many must lie strictly below a value for its
    percent rank (smaller customers over customers - 1) to reach `cut`, given
    `below_all` NULL values counted below every value."""
    return math.ceil(Fraction(str(cut)) * (customers - 1)) - below_all


def _score_by_thresholds(value: Column, thresholds: Sequence[float | None], null_score: int) -> Column:
    """1 + the number of thresholds the value lies strictly above; None passes every value."""
    score = F.lit(1)
    for t in thresholds:
        score = score + (F.lit(1) if t is None else (value > F.lit(t)).cast("int"))
    return F.when(value.isNull(), F.lit(null_score)).otherwise(score)


def approx_rfm_scores(
    sales: DataFrame,
    as_of: str | None = None,
    recency_bands: Sequence[int] = rfm.RECENCY_BANDS,
    cuts: Sequence[float] = rfm.RANK_CUTS,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """RFM scores and segments with approximate frequency and monetary ranks.

    A value's percent rank reaches a cut c exactly when at least
    k = ceil(c * (customers - 1)) values lie strictly below it, that is when it
    exceeds the k-th smallest value. Those order statistics, two per measure,
    come from one `percentile_approx` aggregate over all customers; a customer
    can be scored differently from the exact ranking only when its rank lies
    within customers / accuracy of a cut. Recency is scored exactly.
    """
    metrics = rfm.rfm_metrics(sales, as_of).checkpoint()
    customers, known_monetary = metrics.agg(F.count(F.lit(1)), F.count("monetary")).first()
    null_monetary = customers - known_monetary
    f_needed = [_rank_needed(c, customers, 0) for c in cuts]
    m_needed = [_rank_needed(c, customers, null_monetary) for c in cuts]

    def fractions(needed: list[int], non_null: int) -> list[float]:
        # (k - 1/2) / n lands strictly inside the k-th rank, clear of float rounding.
        return [min(max((k - 0.5) / non_null, 0.0), 1.0) if non_null else 0.0 for k in needed]

    found = metrics.agg(
        F.percentile_approx(F.col("frequency").cast("double"), fractions(f_needed, customers), accuracy).alias("f"),
        F.percentile_approx(F.col("monetary").cast("double"), fractions(m_needed, known_monetary), accuracy).alias(
            "m"
        ),
    ).first()

    def thresholds(needed: list[int], values) -> list[float | None]:
        return [None if k <= 0 else values[i] for i, k in enumerate(needed)]

    if customers <= 1:
        # A lone customer has percent rank 0 on both measures.
        frequency_score = F.lit(1)
        monetary_score = F.lit(1)
    else:
        frequency_score = _score_by_thresholds(
            F.col("frequency").cast("double"), thresholds(f_needed, found["f"]), null_score=1
        )
        # NULL spend ranks first: no customer lies strictly below it.
        null_score = 1 + sum(1 for c in cuts if _rank_needed(c, customers, 0) <= 0)
        monetary_score = _score_by_thresholds(
            F.col("monetary").cast("double"), thresholds(m_needed, found["m"]), null_score=null_score
        )
    scored = metrics.select(
        "customer_no",
        rfm.recency_score(F.col("recency"), recency_bands).alias("recency_score"),
        frequency_score.cast("int").alias("frequency_score"),
        monetary_score.cast("int").alias("monetary_score"),
    )
    code = F.concat(
        F.col("recency_score").cast("string"),
        F.col("frequency_score").cast("string"),
        F.col("monetary_score").cast("string"),
    )
    return scored.withColumn("rfm_code", code).withColumn("rfm_segment", rfm.segment_of(F.col("rfm_code")))


def sample_baskets(sales: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """The lines of a random sample of transactions, each kept or dropped whole.

    A transaction is kept when a seeded 64-bit hash of its number, read as a
    fraction of the hash range, falls below `fraction`; the choice is the same
    on every run and every retry of a task, and needs no shuffle. Lines with a
    NULL transaction number belong to no basket and are dropped.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    if fraction == 1:
        return sales.filter(F.col("transaction_no").isNotNull())
    # The hash is uniform over the signed 64-bit range; keep the lowest `fraction` of it.
    cutoff = math.floor(Fraction(str(fraction)) * 2**64) - 2**63
    return sales.filter(
        F.col("transaction_no").isNotNull() & (F.xxhash64(F.col("transaction_no"), F.lit(seed)) < F.lit(cutoff))
    )


def sampled_association_rules(
    sales: DataFrame,
    fraction: float = 0.25,
    seed: int = 17,
    min_confidence: float = basket.MIN_CONFIDENCE,
    min_lift: float = basket.MIN_LIFT,
    min_leverage: float = basket.MIN_LEVERAGE,
    min_item_support: float = basket.MIN_ITEM_SUPPORT,
    min_pair_support: float = basket.MIN_PAIR_SUPPORT,
) -> DataFrame:
    """Cross-sell rules mined from a `fraction` sample of whole baskets.

    Supports, confidence, lift and leverage are estimates from the sample
    (counts and N refer to the sampled transactions); thresholds apply to the
    estimates. With `fraction` 1 the result equals `cross_sell_recommendations`.
    """
    sampled = sample_baskets(sales, fraction, seed)
    rules = basket.cross_sell_recommendations(
        sampled, min_confidence, min_lift, min_leverage, min_item_support, min_pair_support
    )
    return rules.withColumn("sample_fraction", F.lit(float(fraction)))

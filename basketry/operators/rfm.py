"""Recency, frequency and monetary (RFM) scoring and customer segments.

Per customer: days since the last purchase (against the latest date of the
input, not today), number of purchases and total spend. Frequency and spend are
scored by their exact percent rank among all customers, computed in parallel
(see `basketry.functions.ranking`) instead of a window that would hold every
customer in one task. Recency is scored by fixed day bands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.formatting import percent_text, ratio
from basketry.functions.ranking import count_before
from basketry.operators.metrics import transaction_totals
from basketry.schema import MONEY

# Recency bands in days: 0-100 scores 3, 101-200 scores 2, 201-370 scores 1, else 0.
RECENCY_BANDS = (100, 200, 370)

# Percent-rank cut points: at least 0.8 scores 3, at least 0.5 scores 2, else 1.
RANK_CUTS = (0.5, 0.8)

# Labels of scores 3, 2 and 1 for each measure; score 0 has no label.
RECENCY_LABELS = {3: "3-Active", 2: "2-Hibernating", 1: "1-Churned"}
FREQUENCY_LABELS = {3: "3-Most frequent", 2: "2-Frequent", 1: "1-Least frequent"}
MONETARY_LABELS = {3: "3-Most spending", 2: "2-Normal spending", 1: "1-Least spending"}

# Segment rules on the R, F, M score digits; the first match wins, '_' is any digit.
SEGMENT_RULES = (
    (("333",), "Champions"),
    (("332",), "Loyal Customers"),
    (("331", "323"), "Potential Loyalists"),
    (("313",), "Big Spenders"),
    (("233",), "Can`t Lose Them"),
    (("2_3",), "At Risk"),
    (("32_",), "Normal"),
    (("1__",), "Lost"),
)
UNDEFINED_SEGMENT = "Undefined"


def rfm_metrics(sales: DataFrame, as_of: str | None = None) -> DataFrame:
    """Last purchase date, recency in days, purchases and spend per customer.

    A purchase is a distinct (transaction, date, customer); NULL customer is one
    customer. `as_of` defaults to the latest transaction date of `sales`; the
    customers are then checkpointed, as that date and the report both read them.
    """
    per_customer = transaction_totals(sales).groupBy("customer_no").agg(
        F.max("transaction_date").alias("last_active_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("transaction_amount").cast(MONEY).alias("monetary"),
    )
    if as_of is None:
        per_customer = per_customer.checkpoint()
        as_of_day = per_customer.agg(F.max("last_active_date")).scalar()
    else:
        as_of_day = F.lit(as_of).cast("date")
    return per_customer.select(
        "customer_no",
        "last_active_date",
        F.datediff(as_of_day, F.col("last_active_date")).alias("recency"),
        "frequency",
        "monetary",
    )


def rfm_percent_ranks(metrics: DataFrame) -> DataFrame:
    """Exact ascending percent rank of frequency and monetary over all customers:
    customers with a strictly smaller value over (customers - 1), NULL smallest,
    ties equal, 0 for a single customer.

    The metrics are checkpointed first (one row per customer, far fewer than
    lines): the ranking reads them several times, and this keeps the line
    pipeline from running again for each read.
    """
    metrics = metrics.checkpoint()
    customers = metrics.agg(F.count(F.lit(1))).scalar()
    ranked = count_before(metrics, "frequency", "_f_below")
    ranked = count_before(ranked, "monetary", "_m_below")
    denominator = F.greatest(customers - 1, F.lit(1))
    return ranked.select(
        *metrics.columns,
        (F.col("_f_below").cast("double") / denominator.cast("double")).alias("frequency_percent_rank"),
        (F.col("_m_below").cast("double") / denominator.cast("double")).alias("monetary_percent_rank"),
    )


def recency_score(days: Column, bands: Sequence[int] = RECENCY_BANDS) -> Column:
    """3, 2 or 1 for days within the first, second or third band, else 0."""
    return _band(days, bands)


def _band(days: Column, bands: Sequence[int]) -> Column:
    first, second, third = bands
    return (
        F.when(days.between(0, first), 3)
        .when(days.between(first + 1, second), 2)
        .when(days.between(second + 1, third), 1)
        .otherwise(0)
    )


def _rank_score(rank: Column, cuts: Sequence[float]) -> Column:
    low, high = cuts
    return F.when(rank >= high, 3).when(rank >= low, 2).otherwise(1)


def _label(score: Column, labels: dict[int, str]) -> Column:
    out = F.lit(None).cast("string")
    for value, text in labels.items():
        out = F.when(score == value, F.lit(text)).otherwise(out)
    return out


def segment_of(code: Column, rules=SEGMENT_RULES) -> Column:
    """The first segment whose pattern matches the three-digit code."""
    out = F.lit(UNDEFINED_SEGMENT)
    for patterns, name in reversed(rules):
        test = None
        for p in patterns:
            t = code.like(p) if "_" in p else code == p
            test = t if test is None else test | t
        out = F.when(test, F.lit(name)).otherwise(out)
    return out


def rfm_scores(
    ranks: DataFrame,
    recency_bands: Sequence[int] = RECENCY_BANDS,
    cuts: Sequence[float] = RANK_CUTS,
) -> DataFrame:
    """Score digits for recency (by day bands) and for frequency and monetary (by
    percent-rank cut points), and their R, F, M code."""
    scored = ranks.withColumns(
        {
            "recency_score": _band(F.col("recency"), recency_bands),
            "frequency_score": _rank_score(F.col("frequency_percent_rank"), cuts),
            "monetary_score": _rank_score(F.col("monetary_percent_rank"), cuts),
        }
    )
    return scored.withColumn(
        "rfm_code",
        F.concat(
            F.col("recency_score").cast("string"),
            F.col("frequency_score").cast("string"),
            F.col("monetary_score").cast("string"),
        ),
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Labels of the three scores and the segment of the code."""
    return scores.withColumns(
        {
            "recency_label": _label(F.col("recency_score"), RECENCY_LABELS),
            "frequency_label": _label(F.col("frequency_score"), FREQUENCY_LABELS),
            "monetary_label": _label(F.col("monetary_score"), MONETARY_LABELS),
            "rfm_segment": segment_of(F.col("rfm_code")),
        }
    )


SEGMENTATION_COLUMNS = (
    "customer_no",
    "last_active_date",
    "recency",
    "frequency",
    "monetary",
    "frequency_percent_rank",
    "monetary_percent_rank",
    "recency_score",
    "frequency_score",
    "monetary_score",
    "recency_label",
    "frequency_label",
    "monetary_label",
    "rfm_code",
    "rfm_segment",
)


def customer_segmentation(sales: DataFrame, as_of: str | None = None) -> DataFrame:
    """Every customer's RFM values, ranks, scores, labels and segment."""
    return (
        rfm_metrics(sales, as_of)
        .transform(rfm_percent_ranks)
        .transform(rfm_scores)
        .transform(rfm_segments)
        .select(*SEGMENTATION_COLUMNS)
    )


def rfm_segment_sizes(segments: DataFrame) -> DataFrame:
    """Known customers per segment and their share, largest first.

    A segment held only by the NULL customer is listed with 0. The total is a
    window over the segment rows (a handful), so the segments are computed once.
    """
    sizes = segments.groupBy("rfm_segment").agg(F.count("customer_no").alias("customer_count"))
    total = F.sum("customer_count").over(Window.partitionBy())
    return sizes.select(
        "rfm_segment",
        "customer_count",
        ratio("customer_count", total).alias("proportion"),
        percent_text("customer_count", total).alias("proportion_text"),
    ).orderBy(F.col("customer_count").desc(), "rfm_segment")


def _quintile(rank: Column) -> Column:
    return F.when(rank >= 0.8, 5).when(rank >= 0.6, 4).when(rank >= 0.4, 3).when(rank >= 0.2, 2).otherwise(1)


def rfm_quintile_scores(segments: DataFrame) -> DataFrame:
    """Scores on five bands for each measure beside the segment's scores, with the size of each group.

    `segments` is the result of `customer_segmentation`. Bands are cut by percent
    rank, recent buyers highest; equal values get equal scores, so bands may
    differ in size. Groups count known customers only.
    """
    segments = segments.checkpoint()  # one row per customer, read for the ranks, the groups and the result
    others = F.greatest(segments.agg(F.count(F.lit(1))).scalar() - 1, F.lit(1))
    ranked = count_before(segments, "recency", "less_recent", descending=True)
    measures = {
        "recency_quintile": F.col("less_recent").cast("double") / others.cast("double"),
        "frequency_quintile": F.col("frequency_percent_rank"),
        "monetary_quintile": F.col("monetary_percent_rank"),
    }
    scored = ranked.withColumns({name: _quintile(rank) for name, rank in measures.items()})
    scored = scored.withColumn("quintile_code", F.concat(*(F.col(name).cast("string") for name in measures)))

    # At most 125 quintile codes for each of the 36 codes of the segments.
    codes = ["quintile_code", "rfm_code", "rfm_segment"]
    sizes = scored.groupBy(*codes).agg(F.count("customer_no").alias("known"))
    for code in codes:
        sizes = sizes.withColumn(f"{code}_customers", F.sum("known").over(Window.partitionBy(code)))
    return scored.join(F.broadcast(sizes), codes).select(
        "customer_no",
        *measures,
        "quintile_code",
        "quintile_code_customers",
        "recency_score",
        "frequency_score",
        "monetary_score",
        "rfm_code",
        "rfm_code_customers",
        "rfm_segment",
        "rfm_segment_customers",
    )


def segment_migration(sales: DataFrame, snapshot: str = "2019-06-01") -> DataFrame:
    """Customers moving between segments from a snapshot to the end of the data.

    The first segmentation uses only lines dated before `snapshot` (against their
    own latest date); customers absent then come from 'New'.
    """
    known = sales.filter(F.col("customer_no").isNotNull())
    before = customer_segmentation(known.filter(F.col("transaction_date") < F.lit(snapshot).cast("date")))
    after = customer_segmentation(known)
    moves = after.select("customer_no", F.col("rfm_segment").alias("to_segment")).join(
        before.select("customer_no", F.col("rfm_segment").alias("from_segment")), "customer_no", "left"
    )
    return (
        moves.withColumn("from_segment", F.coalesce("from_segment", F.lit("New")))
        .groupBy("from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def customer_profile(sales: DataFrame) -> DataFrame:
    """One row per known customer: cohort, activity, rhythm, RFM values and segment.

    Ranks come from the full segmentation, whose customer set includes the NULL
    customer.
    """
    from basketry.operators.metrics import customer_purchase_intervals

    known = sales.filter(F.col("customer_no").isNotNull())
    activity = known.groupBy("customer_no").agg(
        F.date_format(F.min("transaction_date"), "yyyy-MM").alias("first_purchase_month"),
        F.countDistinct("year_month").alias("active_months"),
        F.countDistinct("transaction_no").alias("number_of_transactions"),
        F.sum("quantity").cast("long").alias("total_units"),
        F.countDistinct("product_no").alias("distinct_products"),
    )
    rhythm = customer_purchase_intervals(known).select("customer_no", "average_purchase_rate")
    segments = customer_segmentation(sales).filter(F.col("customer_no").isNotNull())
    return (
        activity.join(rhythm, "customer_no", "left")
        .join(segments, "customer_no", "inner")
        .select(
            "customer_no",
            "first_purchase_month",
            "active_months",
            "number_of_transactions",
            "average_purchase_rate",
            "last_active_date",
            "recency",
            "frequency",
            "monetary",
            "rfm_segment",
            "total_units",
            "distinct_products",
        )
    )

"""Cross-sell rules of every market, found in one pass over all of them.

A market is a country as it stands on the lines. Baskets and products are
numbered together with their market, so the pair counting of
`basketry.operators.basket` keeps markets apart by itself, and each market's
thresholds follow from its own number of transactions. Neither the number of
markets nor the share of the largest one changes the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.formatting import share_at_least
from basketry.operators.basket import MIN_CONFIDENCE, MIN_ITEM_SUPPORT, MIN_PAIR_SUPPORT, unordered_pair_counts


def product_affinity_by_country(
    sales: DataFrame,
    min_item_support: float = MIN_ITEM_SUPPORT,
    min_pair_support: float = MIN_PAIR_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """The rules that `basket.cross_sell_recommendations` finds in each country's clean lines.

    `sales` are clean lines of all countries. Lines without a country,
    transaction or product don't count. A transaction with lines in two
    countries is a basket in each. Countries without rules have no row.
    """
    baskets = sales.select("country", "transaction_no", "product_no").dropna().distinct().checkpoint()  # counted, then paired
    sizes = baskets.groupBy("country").agg(F.countDistinct("transaction_no").alias("total"))
    items = baskets.groupBy("country", "product_no").agg(F.count(F.lit(1)).alias("n")).join(sizes, "country")
    # A product of a pair must reach both thresholds itself.
    frequent = items.where(share_at_least("n", "total", max(min_item_support, min_pair_support)))
    kept = baskets.join(frequent, ["country", "product_no"], "left_semi")
    pairs = unordered_pair_counts(
        kept.select(F.struct("country", "transaction_no").alias("transaction_no"), F.struct("country", "product_no").alias("product_no"))
    )
    one_way = F.struct(F.col("product_a.product_no").alias("antecedent"), F.col("product_b.product_no").alias("consequent"))
    other_way = F.struct(F.col("product_b.product_no").alias("antecedent"), F.col("product_a.product_no").alias("consequent"))
    rules = pairs.select("product_a.country", F.col("pair_count").alias("frequency"), F.explode(F.array(one_way, other_way)).alias("rule")).select(
        "country", "rule.*", "frequency"
    )
    counted = lambda side, *more: frequent.select("country", F.col("product_no").alias(side), F.col("n").alias(f"{side}_count"), *more)
    rules = rules.join(counted("antecedent", F.col("total").alias("total_transactions")), ["country", "antecedent"]).join(
        counted("consequent"), ["country", "consequent"]
    )
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    together = wide("frequency") * wide("total_transactions")
    by_chance = wide("antecedent_count") * wide("consequent_count")
    total = F.col("total_transactions").cast("double")
    return rules.where(
        share_at_least("frequency", "total_transactions", min_pair_support)
        & share_at_least("frequency", "antecedent_count", min_confidence)
        & (together > by_chance)
    ).select(
        "country",
        "antecedent",
        "consequent",
        "frequency",
        (F.col("frequency") / F.col("antecedent_count")).alias("confidence"),
        (together.cast("double") / by_chance.cast("double")).alias("lift"),
        ((together - by_chance).cast("double") / (total * total)).alias("leverage"),
        "antecedent_count",
        "consequent_count",
        "total_transactions",
    )

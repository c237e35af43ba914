"""Products that customers come back for after buying another one.

Unlike the rules within one basket, these have a direction in time: B follows A
for a customer whose last purchase of B is dated after their first purchase of
A. So the first and last date of each customer and product hold all that
matters, however often something was bought, and no purchase is ever joined to
another.

Only products that reach the item threshold are paired. A customer's products
are gathered in one array whose ordered pairs JVM functions emit; a customer
with very many is cut into blocks, and pairs of blocks are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.formatting import minimum_count, share_at_least
from basketry.operators.basket import MIN_CONFIDENCE, MIN_ITEM_SUPPORT, MIN_PAIR_SUPPORT, PAIR_BLOCK


def purchase_spans(sales: DataFrame) -> DataFrame:
    """First and last purchase date of each customer and product, neither NULL."""
    return (
        sales.where(F.col("customer_no").isNotNull() & F.col("product_no").isNotNull())
        .groupBy("customer_no", "product_no")
        .agg(F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last"))
    )


def _followed(earlier: Column, later: Column) -> Column:
    """(a, b) for each product a of `earlier` that another one b of `later` follows."""
    after = lambda a: F.filter(later, lambda b: (b["last"] > a["first"]) & (b["product_no"] != a["product_no"]))
    pair = lambda a: F.transform(after(a), lambda b: F.struct(a["product_no"].alias("antecedent"), b["product_no"].alias("consequent")))
    return F.flatten(F.transform(earlier, pair))


def follow_up_counts(spans: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """How many customers bought `consequent` on a later day than their first `antecedent`."""
    gathered = spans.groupBy("customer_no").agg(F.collect_list(F.struct("product_no", "first", "last")).alias("items"))
    small = gathered.where(F.size("items") <= block).select(F.explode(_followed(F.col("items"), F.col("items"))).alias("pair"))
    parts = F.transform(
        F.sequence(F.lit(0), F.ceil(F.size("items") / block).cast("int") - 1), lambda k: F.slice("items", k * block + 1, block)
    )
    blocks = gathered.where(F.size("items") > block).select("customer_no", F.posexplode(parts).alias("k", "part"), F.size(parts).alias("parts"))
    pairs = blocks.select("customer_no", F.col("k").alias("i"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("j"))
    one = lambda k, name: blocks.select("customer_no", F.col("k").alias(k), F.col("part").alias(name))
    large = (
        pairs.join(one("i", "earlier"), ["customer_no", "i"])
        .join(one("j", "later"), ["customer_no", "j"])
        .select(F.explode(_followed(F.col("earlier"), F.col("later"))).alias("pair"))
    )
    return small.unionAll(large).groupBy("pair.antecedent", "pair.consequent").agg(F.count(F.lit(1)).alias("frequency"))


def follow_up_purchase_rules(
    sales: DataFrame,
    min_item_support: float = MIN_ITEM_SUPPORT,
    min_pair_support: float = MIN_PAIR_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Rules "who bought `antecedent` buys `consequent` on a later day", counted over customers.

    Both products must be bought by `min_item_support` of all customers, in this
    order by `min_pair_support`, and by `min_confidence` of the antecedent's
    customers; and more often than if the two had nothing to do with each other
    (lift > 1). All thresholds are tested exactly on the counts.
    """
    spans = purchase_spans(sales).checkpoint()  # counted, then paired
    customers = spans.select("customer_no").distinct().count()
    counts = spans.groupBy("product_no").agg(F.count(F.lit(1)).alias("n"))
    frequent = counts.where(F.col("n") >= minimum_count(customers, max(min_item_support, min_pair_support)))
    rules = follow_up_counts(spans.join(frequent, "product_no", "left_semi")).where(
        F.col("frequency") >= minimum_count(customers, min_pair_support)
    )
    for side in ("antecedent", "consequent"):
        rules = rules.join(frequent.select(F.col("product_no").alias(side), F.col("n").alias(f"{side}_customers")), side)
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    together = wide("frequency") * F.lit(customers).cast("decimal(38,0)")
    by_chance = wide("antecedent_customers") * wide("consequent_customers")
    return rules.where(share_at_least("frequency", "antecedent_customers", min_confidence) & (together > by_chance)).select(
        "antecedent",
        "consequent",
        "frequency",
        (F.col("frequency") / F.col("antecedent_customers")).alias("confidence"),
        (together.cast("double") / by_chance.cast("double")).alias("lift"),
        "antecedent_customers",
        "consequent_customers",
        F.lit(customers).cast("long").alias("total_customers"),
    )

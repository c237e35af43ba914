"""Matched cancellations, follow-up rules and market rules on made-up lines, also with very large customers."""

import random

import pytest
from pyspark.sql import functions as F

from basketry.operators import follow_up, returns
from basketry.plans import reports
from support import data_dir, line, lines_frame


def plain_match(cancellation, sales):
    no, day, product, _, _, quantity, customer, *_ = cancellation
    fits = [
        s
        for s in sales
        if None not in (day, s[1], product, customer) and (s[6], s[2]) == (customer, product) and s[1] <= day and s[5] >= -quantity
    ]
    best = max(fits, key=lambda s: (s[5] == -quantity, s[1], -s[5], s[0] is not None, s[0] or ""), default=None)
    return (no, product, quantity, best and best[0], best and best[1], best and best[5])


def test_cancellations_of_one_large_account_find_their_best_sales(spark):
    generator = random.Random(3)
    day = lambda: f"2019-{generator.randint(1, 3):02}-{generator.randint(1, 9):02}"
    amounts = [1, 2, 3, 4, 5, 7, 8, 12, 100, 2**31 - 1]
    sales = [
        line(generator.choice([str(i), None]), generator.choice([day(), day(), None]), "AB"[i % 2], "Mug", "1.00", generator.choice(amounts), "7")
        for i in range(600)
    ]
    cancelled = [
        line(f"C{i}", generator.choice([day(), day(), None]), generator.choice(["A", "B", None]), "Mug", "1.00", -generator.choice([0, 6, 9, *amounts]), generator.choice(["7", "7", "8", None]))
        for i in range(400)
    ]
    cancelled.append(line("C", "2019-03-30", "A", "Mug", "1.00", -(2**31), "7"))
    found = returns.match_cancellations_to_sales(lines_frame(spark, sales + cancelled)).collect()
    got = sorted(((r.transaction_no, r.product_no, r.quantity, r.sale_transaction_no, r.sale_date, r.sale_quantity) for r in found), key=repr)
    assert got == sorted((plain_match(c, sales) for c in cancelled), key=repr)
    assert all(r.matched == (r.sale_date is not None) for r in found)
    assert 60 < sum(r.matched for r in found) < 400


@pytest.mark.parametrize("block", [1, 3, 256])
def test_follow_ups_are_the_same_for_every_block_size(spark, block):
    generator = random.Random(8)
    bought = {(str(c), p, generator.randint(1, 5)) for c in range(6) for p in "ABCDEFG" for _ in range(generator.randint(0, 2))}
    spans = follow_up.purchase_spans(spark.createDataFrame(list(bought), "customer_no string, product_no string, transaction_date int"))
    expected = {}
    for a in "ABCDEFG":
        for b in "ABCDEFG":
            first = {c: min(d for c2, p, d in bought if (c2, p) == (c, a)) for c, p, _ in bought if p == a}
            n = len({c for c, p, d in bought if p == b and a != b and c in first and d > first[c]})
            expected |= {(a, b): n} if n else {}
    assert {(r.antecedent, r.consequent): r.frequency for r in follow_up.follow_up_counts(spans, block).collect()} == expected


def test_rules_of_the_default_country_are_the_cross_sell_rules(spark):
    tables = data_dir("sf0.001")
    of_markets = reports.product_affinity_by_country(spark, tables).where(F.col("country") == "United Kingdom").drop("country")
    cross_sell = reports.cross_sell_recommendations(spark, tables).select(of_markets.columns)
    assert sorted(map(tuple, of_markets.collect())) == sorted(map(tuple, cross_sell.collect()))
    assert cross_sell.count()

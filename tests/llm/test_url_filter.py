"""Verdicts on made-up addresses against a plain search for rules and terms."""

import random
import re

import pytest

from basketry.llm import queries, url_filter
from basketry.llm.url_filter import SOFT_TERMS, STRICT_TERMS

#: Made-up addresses, with the odd cases.
ADDRESSES = [
    None,
    "",
    "no address",
    "example.com/en/",
    "http://",
    "http://example.com",
    "http://example.com/",
    "http://example.com/en",
    "https://EXAMPLE.com/en/1?x=/y#z",
    "https://www.Example.COM/en/1",
    "https://a.www.example.com/en/",
    "https://notexample.com/en/",
    "https://shop.example.net/es/",
    "https://shop.example.net/ES/",
    "https://example.net#/es/",
    "https://example.net?u=http://a.com/",
    "https://free-bets.example.org/",
    "https://free.example.org/free/free",
    "https://sussex-x-ray.example.org/",
    "https://example.org/XXX/a.html",
    "https://example.org/xxxl",
    "https://example.org/中xxx",
    "https://example.org:80/a\nb?free-sex",
    "://com/",
]


def plain(url, rules, min_soft=2):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = parts.groups() if parts else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [
        (len(rule), rule, verdict)
        for rule, verdict in rules
        for h, p in [(rule[: rule.index("/")], rule[rule.index("/") :])]
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    words = lambda terms: sum(bool(re.search(rf"(?<![^\W_]){t}(?![^\W_])", host + path.lower())) for t in terms)
    blocked = words(STRICT_TERMS) or words(SOFT_TERMS) >= min_soft
    _, rule, verdict = max(fits, default=(0, None, "block" if blocked else "allow"))
    return host, path, rule, verdict


@pytest.mark.parametrize("rules", [queries.ADDRESS_RULES, ()])
def test_verdicts_equal_a_plain_search(spark, rules):
    generator = random.Random(3)
    terms = [*STRICT_TERMS[:3], *SOFT_TERMS[:12], "news", "en", "www", "es", "com", "net", "example"]
    made_up = ["http://" + "".join(generator.choice(terms) + generator.choice("..-/_?a") for _ in range(6)) for _ in range(400)]
    rows = [(i, url, "kept") for i, url in enumerate(ADDRESSES + made_up + ADDRESSES)]
    df = spark.createDataFrame(rows, "page_id long, url string, verdict string").repartition(2)
    found = url_filter.judge_addresses(df, rules).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == plain(r.url, rules), r.url
    assert {"allow", "block"} == {r.verdict for r in found if r.rule is None}


def test_empty_tables_and_vocabularies(spark):
    df = spark.createDataFrame([("http://xxx.example/",)], "url string")
    assert url_filter.judge_addresses(df.where("false")).count() == 0
    assert url_filter.judge_addresses(df, strict=(), soft=()).first().verdict == "allow"

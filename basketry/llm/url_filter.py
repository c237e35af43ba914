"""Which pages to fetch or keep, judged by their address alone.

Rules name a host and the beginning of a path, with a verdict; the longest rule
that fits an address decides. All other addresses are judged by a vocabulary.
A strict term is enough to block an address. Soft terms also occur in harmless
addresses, so only several different ones block. Terms count as whole words:
`sex` is in `sex-shop.example`, but not in `essex.example`.

One pass of an Aho-Corasick automaton finds all terms of an address, however
many the vocabulary has, and rules are looked up by each ending of the host. So
long lists of either cost little more than short ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Words of addresses that hardly any other page has than pornography and advertised prescription drugs.
STRICT_TERMS = (
    "camgirl", "camgirls", "cialis", "hentai", "milf", "porn", "porno", "pornos", "pornography",
    "sexcam", "sexcams", "viagra", "xxx",
)
#: Words of pornography, gambling, drug sales, loan offers, illegal copies, advertising and link
#: farms that other pages have too.
SOFT_TERMS = (
    "ads", "adserver", "adult", "adults", "affiliate", "backlinks", "banner", "bet", "bets",
    "betting", "bingo", "bonus", "casino", "casinos", "cheap", "click", "crack", "credit", "dating",
    "escort", "escorts", "erotic", "farm", "fetish", "free", "girls", "hot", "jackpot", "keygen",
    "links", "loan", "loans", "naked", "nude", "nudes", "payday", "pharmacy", "pills", "poker",
    "popup", "replica", "roulette", "seo", "serial", "sex", "sexy", "slot", "slots", "spam",
    "torrent", "track", "tracker", "tracking", "warez", "webcam", "win", "winner", "x",
)
#: Different soft terms that block an address.
MIN_SOFT_TERMS = 2
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"://([^/?#]*)([^?#]*)"


def address_parts(url) -> tuple[F.Column, F.Column]:
    """Host in lower case, with its port if it has one, and path; both empty for NULL or without `://`."""
    part = lambda i: F.coalesce(F.regexp_extract(url, _PARTS, i), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (term, False))
    for term in strict:  # a term in both lists is strict
        found.add_word(term, (term, True))
    found.make_automaton()
    return found


def _count_terms(address: str, automaton: ahocorasick.Automaton) -> tuple[int, int]:
    """Different strict and soft terms that stand in `address` as whole words."""
    found = set()
    for last, (term, strict) in automaton.iter(address):
        first = last + 1 - len(term)
        if not (first and address[first - 1].isalnum()) and not address[last + 1 : last + 2].isalnum():
            found.add((term, strict))
    n_strict = sum(strict for _, strict in found)
    return n_strict, len(found) - n_strict


@lru_cache(maxsize=4)
def _by_host(rules: tuple[tuple[str, str], ...]) -> dict[str, list[tuple[str, str, str]]]:
    hosts = defaultdict(list)
    for rule, verdict in rules:
        host, slash, path = rule.partition("/")
        hosts[host].append((slash + path, rule, verdict))
    return dict(hosts)


def _longest_rule(host: str, path: str, rules: dict) -> tuple[str | None, str | None]:
    """The longest rule that fits, with its verdict; of equally long ones that with the longer host."""
    best = (None, None)
    ending = host
    while ending:
        for start, rule, verdict in rules.get(ending, ()):
            if path.startswith(start) and (best[0] is None or len(rule) > len(best[0])):
                best = rule, verdict
        ending = ending.partition(".")[2]
    return best


def judge_addresses(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    min_soft: int = MIN_SOFT_TERMS,
) -> DataFrame:
    """Add the verdict on each `url` and what led to it.

    `rules` are pairs of a host with the beginning of a path, such as
    `example.com/news/`, and `allow` or `block`. A rule also holds for all
    subdomains of its host. Of a rule given twice the first counts.

    Adds host, path, rule (the one that decided, or NULL), n_strict, n_soft
    (different terms in host and path, in lower case) and verdict; columns of
    these names are replaced, others stay as they are. An address that is NULL,
    empty or lacks `://` has an empty host and path, and is allowed. Query and
    fragment aren't looked at. Repeated rows get the same result.
    """
    rules, strict, soft = tuple(map(tuple, rules)), tuple(strict), tuple(soft)

    @F.pandas_udf("rule string, n_strict int, n_soft int, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        of_host, automaton = _by_host(rules), _automaton(strict, soft)
        found = []
        for host, path in zip(hosts, paths):
            rule, verdict = _longest_rule(host, path, of_host)
            n_strict, n_soft = _count_terms(host + path.lower(), automaton) if len(automaton) else (0, 0)
            found.append((rule, n_strict, n_soft, verdict or (BLOCK if n_strict or n_soft >= min_soft else ALLOW)))
        return pd.DataFrame(found, columns=["rule", "n_strict", "n_soft", "verdict"])

    host, path = address_parts(F.col("url"))
    return pages.withColumns({"host": host, "path": path, "verdict": judge(host, path)}).withColumns(
        {"rule": F.col("verdict.rule"), "n_strict": F.col("verdict.n_strict"), "n_soft": F.col("verdict.n_soft"), "verdict": F.col("verdict.verdict")}
    )

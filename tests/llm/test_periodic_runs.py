"""Runs of repeated words against a plain search of every lag, over small made-up texts."""

import hashlib
import random
import re

import pytest

from basketry.llm import periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collapsed(text):
    words = words_of(text)
    dropped = {i for start, length, period in plain_runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    generator = random.Random(7)
    texts = [None, "", " \n ", "a", "a " * 11, "a " * 12, "é中  x\t" * 9, "A a " * 6, "a b c d e f " * 2 + "a"]
    for n in range(400):
        kinds, size = generator.choice([1, 2, 3, 6, 30]), generator.choice([11, 12, 40, 150])
        words = [generator.choice("abcdefghijklmnopqrstuvwxyz0123"[:kinds]) for _ in range(size)]
        for _ in range(n % 4):
            start, period = generator.randrange(size), generator.randint(1, size // 3)
            for i in range(start, generator.randint(start, size)):
                words[i] = words[start + (i - start) % period]
        texts.append(generator.choice([" ", "\n", "  \t"]).join(words) + generator.choice(["", " "]))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts()
    rows = [(i, t, "kept", "kept", i) for i, t in enumerate(texts + texts[:9])]
    return spark.createDataFrame(rows, "doc_id long, text string, runs_of string, piece string, start long").repartition(3)


def test_runs_equal_a_plain_search_of_every_lag(docs):
    found = periodic_runs.find_runs(docs).collect()
    assert len(found) == docs.count()
    assert sum(len(r.runs) for r in found) > 150
    for r in found:
        words = words_of(r.text)
        assert r.n_words == len(words)
        assert [tuple(run) for run in r.runs] == plain_runs(words), r.text
        assert r.collapsed == collapsed(r.text)
        assert (r.runs_of, r.piece, r.start) == ("kept", "kept", r.doc_id)


def test_summary_names_the_longest_run(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in periodic_runs.summarise_runs(docs).collect():
        runs = plain_runs(words_of(texts[r.doc_id]))
        longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *longest)
        assert r.exponent_milli == (1000 * longest[1] // longest[2] if runs else None)
        listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert r.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(collapsed(texts[r.doc_id]).encode()).hexdigest()


def test_very_long_texts(spark):
    generator = random.Random(1)
    words = [str(generator.randrange(500)) for _ in range(40_000)]
    again = [words[i % 15_001] for i in range(60_000)]
    # Each round of splitting takes two words off the beginning of this one.
    chain = [f"w{i + d}" for i in range(50_000) for d in (2, 1)]
    texts = [" ".join(t) for t in (words, again, chain + ["a", "b", "c"] * 5, ["x"] * 500_000)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    runs = {r.doc_id: [tuple(run) for run in r.runs] for r in periodic_runs.find_runs(df).collect()}
    assert runs == {0: [], 1: [(0, 60_000, 15_001)], 2: [(100_000, 15, 3)], 3: [(0, 500_000, 1)]}


def test_empty_table(docs):
    assert periodic_runs.summarise_runs(docs.where("false")).count() == 0

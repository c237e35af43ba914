"""Measures, token counts, languages and mixes against plain Python versions over small texts."""

import hashlib
import math
import os
import random
import re
import weakref
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from basketry.llm import bpe, languages, mixing, quality, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"
#: Made-up texts with the odd cases: NULL, empty, blanks, repeats, special strings, other scripts.
ODD = [
    None,
    "",
    " ",
    "\n\n\t",
    "one",
    "one two three four five six seven eight nine ten " * 5,
    "a line\na line\n\n  \na line\r\nthe end",
    "é ü ñ 中文 текст x\x1fy *** <|endoftext|> $5 | it's we'll",
    "<|endoftext|>",
    "x" * 5000,
    "  double  spaces  and\n \n mixed \t blanks ",
    "Über straße 😀😀 #1 & co <b>",
]


@pytest.fixture(scope="module")
def docs(spark):
    generator = random.Random(4)
    pieces = ["the", "cat", "*", "sat", "\n", " ", "dé", "\t", "on", "mat."]
    texts = ODD + ["".join(generator.choice(pieces) + generator.choice([" ", ""]) for _ in range(n)) for n in range(0, 400, 4)]
    rows = [(i, t, None, f"s{i % 3}" if i % 7 else None, "clash") for i, t in enumerate(texts + texts[:20])]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def measures(text):
    words = [m for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    tokens = [m.group() for m in words]
    windows = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    found = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(8)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(tokens), sum(map(len, tokens)), symbols, again, len(repeated)


def test_measures_equal_a_plain_count(docs):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in quality.apply_quality_rules(docs).collect():
        assert tuple(row[n] for n in names) == measures(row.text or ""), row.text
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)


def test_lines_of_many_documents_are_removed(spark):
    # Made-up pages: a notice on every page of one host, which is most of the text of some.
    own = lambda i: " ".join(chr(97 + k) + "abcdefghij"[i // 100] + "klmnopqrst"[i // 10 % 10] + "uvwxyzabcd"[i % 10] for k in range(20))
    rows = [(i, f"Notice {i}\n{own(i)}", "a") for i in range(30)]
    rows += [(100 + i, f"Notice {i}\n{own(i + 50)}", "b") for i in range(8)]
    long_notice = "all rights reserved " * 20
    rows += [(200 + i, f"{long_notice}\n{own(i + 100)}", "a") for i in range(12)]
    rows += [(300 + i, own(999), "a") for i in range(40)]
    found = quality.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for row in found.withColumn("rest", quality.remaining_text()).collect():
        if row.doc_id < 100:
            assert row.rest == own(row.doc_id) and row.kept
        elif 200 <= row.doc_id < 300:
            assert row.removed_lines == [0] and not row.kept
        else:
            assert row.rest == row.text and row.kept  # a rare line; copies of one text count once


def test_unrelated_documents_do_not_keep_a_notice(spark):
    # Made-up pages: 12 of a host's 13,000 share a notice, in spaced words or not, and others a short line.
    notice = {0: "All rights reserved", 1: "未经许可不得转载本站内容", 2: "Thanks"}
    name = lambda i: "".join(chr(97 + i // 26**k % 26) for k in range(3))
    rows = [(i, f"{notice[i % 3]}\n{name(i)}" if i < 36 else name(i), "a") for i in range(13_000)]
    found = quality.find_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    expected = {hashlib.md5(text.encode()).hexdigest() for i, text, _ in rows[:36] if i % 3 < 2}
    assert {r.text_key for r in found.collect()} == expected


def test_tokens_equal_the_library(docs):
    vocabulary = queries.default_vocabulary()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))
    library.no_truncation()
    library.no_padding()
    encoded = bpe.decode_documents(bpe.encode_documents(docs, vocabulary), vocabulary)
    for row in bpe.count_tokens(encoded, vocabulary).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert list(bpe.unpack(row.token_ids)) == ids and row.n_tokens == len(ids)
        assert row.decoded == (row.text or "") == library.decode(ids, skip_special_tokens=False)


def test_a_worker_lets_go_of_the_strings_of_its_former_vocabulary(monkeypatch):
    monkeypatch.setattr(bpe, "_workers", {})
    vocabulary = queries.default_vocabulary()
    former = bpe._of_worker("former", lambda: bpe.Encoder(vocabulary, {}))
    left, former = weakref.ref(former), None
    bpe._of_worker("next", lambda: bpe.Encoder(vocabulary, {}))
    assert left() is None


def test_workers_remember_no_strings_after_a_task(spark, docs):
    vocabulary = queries.default_vocabulary()

    def remembered(batches):
        assert list(batches)
        yield pa.record_batch({"id": [len(bpe._workers)]})

    for add_column in (bpe.encode_documents, bpe.count_tokens):
        assert add_column(docs, vocabulary).count() == docs.count()
        add_column(docs, vocabulary).collect()
        assert spark.range(0, 64, 1, 16).mapInArrow(remembered, "id long").where("id > 0").count() == 0


def test_decoding_keeps_the_other_columns_and_replaces_its_own(docs):
    vocabulary = queries.default_vocabulary()
    encoded = bpe.encode_documents(docs, vocabulary).withColumn("decoded", F.lit("old"))
    rows = bpe.decode_documents(encoded, vocabulary).collect()
    assert {(r.doc_id, r.text, r.decoded) for r in rows} == {(r.doc_id, r.text, r.text or "") for r in docs.collect()}


def test_language_of_held_out_documents(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    held_out = [r for r in queries.predicted_languages(spark, folder).collect() if r.held_out]
    assert len(held_out) > 150
    assert sum(known[r.doc_id] == r.lang_pred for r in held_out) >= 0.97 * len(held_out)


def test_language_of_odd_texts(docs):
    untaught = languages.train(docs)
    assert {r.lang_pred for r in languages.predict_languages(docs, untaught).collect()} == {"und"}
    taught = languages.train(docs.withColumn("lang", F.lit("xx")))
    for row in languages.predict_languages(docs, taught).collect():
        letters = any(c.isalpha() for c in row.text or "")
        assert (row.lang_pred, row.lang_score) == (("xx", 1.0) if letters else ("und", 0.0))


def test_texts_in_no_learned_language_are_rejected(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    taught = spark.read.parquet(f"{folder}/documents.parquet").select(corpus_pipeline.COLUMNS)
    # Made-up sentences in languages that no document teaches, and random letters.
    draw = random.Random(5)
    strange = [
        "Wczoraj wieczorem poszliśmy do kina, a potem wróciliśmy do domu piechotą.",
        "Ieri sera siamo andati al cinema e poi siamo tornati a casa a piedi.",
        "Вчера вечером мы ходили в кино, а потом вернулись домой пешком.",
        "昨天晚上我们去看了电影，然后走路回家。",
        *("".join(draw.choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(n)) for n in range(40, 400, 20)),
    ]
    rows = [(-1 - i, t, None, "new", len(t)) for i, t in enumerate(strange)]
    docs = taught.union(spark.createDataFrame(rows, taught.schema))
    kept = [r.doc_id for r in corpus_pipeline.identify_languages(spark, docs, folder).select("doc_id").collect()]
    assert not [strange[-1 - i] for i in kept if i is not None and i < 0]
    assert len(kept) >= 0.98 * taught.where(F.col("text").rlike(r"\p{L}")).count()


def test_a_language_score_depends_on_its_text_alone(spark):
    rows = [(i, t * 3, l) for i, (t, l) in enumerate([("the cat and the dog", "en"), ("le chat et le chien", "fr")] * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train(docs)
    together = {r.text: (r.lang_pred, round(r.lang_score, 9)) for r in languages.predict_languages(docs.coalesce(1), model).collect()}
    for text, found in together.items():
        alone = languages.predict_languages(docs.where(F.col("text") == text).limit(1), model).first()
        assert (alone.lang_pred, round(alone.lang_score, 9)) == found


def test_mix_meets_weights_budget_and_repeats(spark):
    # One source has most rows; two small ones are repeated, up to the limit.
    sizes = {"big": 3000, "mid": 300, "small": 30}
    rows = [(i, "w " * (1 + i % 9), s) for s, n in sizes.items() for i in range(n)] + [(-1, None, None), (-2, "", "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, block_tokens=1000, max_repeats=3.0).toPandas()
    tokens = docs.withColumn("n", mixing.count_words(F.col("text"))).groupBy("source").agg(F.sum("n")).toPandas()
    tokens = dict(tokens.itertuples(index=False))
    budget = sum(tokens.values())
    taken = mixed.groupby("source").n_tokens.sum()
    assert abs(taken.sum() - budget) <= 3 * 9
    assert taken["small"] / tokens["small"] == pytest.approx(3, abs=0.1)
    assert taken["mid"] / tokens["mid"] > 1 > taken["big"] / tokens["big"]
    assert set(mixed[mixed.n_tokens == 0].doc_id) == {-1, -2}
    per_block = mixed.pivot_table(index="block", columns="source", values="n_tokens", aggfunc="sum", fill_value=0)
    assert len(per_block) == math.ceil(budget / 1000)
    assert (per_block["big"] / per_block.sum(axis=1)).std() < 0.05
    again = mixing.mix_sources(docs.repartition(7), block_tokens=1000, max_repeats=3.0).toPandas()
    key = ["doc_id", "source", "pass", "block", "block_order"]
    assert sorted(map(str, mixed[key].values.tolist())) == sorted(map(str, again[key].values.tolist()))


def test_mix_weighs_texts_without_spaces(spark):
    # Made-up sources of similar size; only one has spaces.
    texts = {"spaced": "river " * 50, "unspaced": "河流" * 30, "encoded": "QmFzZTY0" * 40}
    docs = spark.createDataFrame([(i, t, s) for i in range(40) for s, t in texts.items()], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs).groupBy("source").agg(F.sum("n_tokens").alias("n"), F.max("pass").alias("last")).collect()
    taken = {r.source: r.n / sum(x.n for x in mixed) for r in mixed}
    assert min(taken.values()) > 0.2 and max(r["last"] for r in mixed) <= 1
    counted = mixing.mix_sources(docs.withColumn("n_tokens", F.lit(7)), tokens=F.col("n_tokens"))
    assert {r.n_tokens for r in counted.collect()} == {7}


def test_natural_shares_when_already_even(spark):
    sources = spark.createDataFrame([("a", 100), ("b", 100), ("c", 0)], "source string, tokens long")
    weighted, _ = mixing.source_weights(sources, 200.0)
    assert {r.source: round(r.weight, 6) for r in weighted.collect()} == {"a": 0.5, "b": 0.5, "c": 0.0}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    vocabulary = queries.default_vocabulary()
    assert quality.apply_quality_rules(empty).count() == 0
    assert bpe.decode_documents(bpe.encode_documents(empty, vocabulary), vocabulary).count() == 0
    assert languages.predict_languages(empty, languages.train(empty)).count() == 0
    assert mixing.mix_sources(empty).count() == 0


def test_digest_of_ids_is_little_endian(spark):
    assert hashlib.sha256(bpe.pack([1, 70000])).digest() == hashlib.sha256(b"\1\0\0\0\x70\x11\1\0").digest()

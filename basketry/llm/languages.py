"""Language of a text: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, and every run of one to three characters that starts in
a text falls into one of `BUCKETS` buckets. Training counts the buckets of all
labelled texts for each language; a model is the matrix of smoothed log
probabilities, whose size depends on the number of languages only, so it is
broadcast. A batch of texts is scored by looking up the rows of its n-grams and
adding them up for each text.

The posterior only compares the learned languages with each other. Whether a
text is in any of them shows in its fit: how probable its letters are in the
language found, against the range of that language's labelled texts.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
ORDERS = 3
UNDETERMINED = "und"
SLICE_CHARACTERS = 1_000_000
#: What chance can take from the mean log probability of n trigrams, times the root of n.
CHANCE = 8.0
#: The share of a language's labelled texts that may lie below its range.
BELOW_RANGE = 0.001
_LETTER = regex.compile(r"\p{L}")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order and, for each, log probabilities by bucket and its prior."""

    languages: list[str]
    log_probabilities: np.ndarray
    log_priors: np.ndarray


def _slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about `SLICE_CHARACTERS` characters, one text at least."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SLICE_CHARACTERS:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter or a mark on one."""
    return np.array([unicodedata.category(chr(i))[0] in "LM" for i in range(sys.maxunicode + 1)])


def _ngrams(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the n-gram that starts at each character, by order, each text's first and last position, and the characters.

    Two line ends follow each text, so that no n-gram reaches the next one.
    """
    lowered = [text.lower() for text in texts]
    lengths = np.array([len(text) + 2 for text in lowered])
    joined = "\n\n".join(lowered) + "\n\n\n\n"
    characters = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    ends = np.cumsum(lengths)
    n = int(ends[-1])
    buckets, run = [], np.zeros(n, np.uint64)
    for order in range(ORDERS):
        run = (run + characters[order : order + n] + np.uint64(1)) * _FACTOR
        run ^= run >> np.uint64(29)
        buckets.append(((run * _FACTOR) >> np.uint64(48)).astype(np.int64) % BUCKETS)
    return buckets, ends - lengths, ends - 2, characters


def train(labelled: DataFrame) -> LanguageModel:
    """A model from all rows of `labelled` (text, lang); rows with a NULL in either column teach nothing."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        for batch in batches:
            texts, langs = (batch.column(c).to_pylist() for c in ("text", "lang"))
            for lang in set(langs):
                own = [t for t, l in zip(texts, langs) if l == lang]
                total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                documents[lang] = documents.get(lang, 0) + len(own)
                for start, end in _slices(own):
                    buckets, begin, stop, _ = _ngrams(own[start:end])
                    change = np.zeros(len(buckets[0]) + 1, np.int64)
                    np.add.at(change, begin, 1)
                    np.add.at(change, stop, -1)
                    inside = np.cumsum(change[:-1]) > 0
                    for order in buckets:
                        total += np.bincount(order[inside], minlength=BUCKETS)
        for lang, total in counts.items():
            used = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "lang": pa.array([lang] * (len(used) + 1), pa.string()),
                    "bucket": pa.array(np.append(used, -1)),  # -1: number of texts
                    "n": pa.array(np.append(total[used], documents[lang])),
                }
            )

    rows = labelled.select("text", "lang").dropna()
    counted = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counted.toArrow()  # at most BUCKETS + 1 rows for each language
    languages = sorted(set(table["lang"].to_pylist()))
    matrix = np.zeros((len(languages), BUCKETS + 1))
    position = {lang: i for i, lang in enumerate(languages)}
    matrix[[position[lang] for lang in table["lang"].to_pylist()], table["bucket"].to_numpy()] = table["n"].to_numpy()
    smoothed = matrix[:, :-1] + 0.5
    texts = matrix[:, -1]
    return LanguageModel(
        languages,
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32),
        np.log(texts / max(texts.sum(), 1)),
    )


def _fit(model: LanguageModel, best: np.ndarray, trigrams: np.ndarray, begin: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Mean log probability of each text's trigrams of letters in its `best` language, plus what chance can take.

    NaN for texts without three letters in a row. Digits and symbols don't count: they tell no language.
    """
    letter = _letters()[characters]
    n = len(trigrams)
    at = np.flatnonzero(letter[:n] & letter[1 : n + 1] & letter[2 : n + 2])
    text = np.searchsorted(begin, at, side="right") - 1
    count = np.bincount(text, minlength=len(begin))
    total = np.bincount(text, model.log_probabilities[best[text], trigrams[at]], minlength=len(begin))
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(count > 0, total / count + CHANCE / np.sqrt(count), np.nan)


def _score(model: LanguageModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Most likely language of each text, its posterior probability and the text's fit."""
    buckets, begin, stop, characters = _ngrams(texts)
    scores = np.empty((len(texts), len(model.languages)))
    bounds = np.column_stack([begin, stop]).ravel()
    for k, of_bucket in enumerate(model.log_probabilities):
        total = of_bucket[buckets[0]].astype(np.float64)
        for order in buckets[1:]:
            total += of_bucket[order]
        scores[:, k] = np.where(stop > begin, np.add.reduceat(total, bounds)[::2], 0) + model.log_priors[k]
    best = scores.argmax(axis=1)  # ties: the first in alphabetical order
    scores -= scores.max(axis=1, keepdims=True)
    return best, 1 / np.exp(scores).sum(axis=1), _fit(model, best, buckets[-1], begin, characters)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `lang_score` (0 to 1, the posterior probability) and `lang_fit`, replacing columns of those names.

    `lang_fit` is the mean log probability of the text's trigrams of letters in
    `lang_pred`, with an allowance for short texts; NULL if it has none.

    The whole `text` is scored. A text that is NULL or has no letter is `und`
    with score 0, and so is every text if the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "lang_score", "lang_fit")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found, score, fit = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.full(len(texts), np.nan)
            known = [i for i, t in enumerate(texts) if t and model.languages and _LETTER.search(t)]
            for start, end in _slices([texts[i] for i in known]):
                rows = known[start:end]
                best, score[rows], fit[rows] = _score(model, [texts[i] for i in rows])
                for i, k in zip(rows, best):
                    found[i] = model.languages[k]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array(score), pa.array(fit, from_pandas=True)],
                [*batch.schema.names, "lang_pred", "lang_score", "lang_fit"],
            )

    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score"), F.lit(None).cast("double").alias("lang_fit")).schema
    return kept.mapInArrow(run, schema)


def keep_learned(docs: DataFrame, model: LanguageModel, min_score: float) -> DataFrame:
    """The rows of `docs` (text, lang) in a language of `model`, with the columns of `predict_languages`.

    A text stays if its posterior is `min_score` or more and its fit lies in
    the range of the texts labelled with the language found. One without three
    letters in a row has no fit, and stays if it is labelled with that language.
    """
    found = predict_languages(docs, model)
    agrees = F.col("lang").eqNullSafe(F.col("lang_pred"))
    ranges = found.where(agrees).groupBy("lang_pred").agg(F.percentile_approx("lang_fit", BELOW_RANGE, 10_000).alias("_least"))
    least = {r.lang_pred: r._least for r in ranges.collect() if r._least is not None}  # a row for each language
    limit = F.lit(None).cast("double")
    for lang, value in least.items():
        limit = F.when(F.col("lang_pred") == lang, value).otherwise(limit)
    fits = F.when(F.col("lang_fit").isNull(), agrees).otherwise(F.coalesce(F.col("lang_fit") >= limit, F.lit(False)))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= min_score) & fits)

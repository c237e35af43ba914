"""Quality rules: heuristics on single texts and line frequency across documents.

A line that very many documents of one host carry is boilerplate, such as a
menu or a licence notice. Lines are normalised (lower case, numbers as 0, white
space collapsed) and hashed; the distinct documents with each line are counted
for each host, copies of one text counting once. Lines above the limit are
removed, and a document that loses most of its text that way is rejected. The
limit is the same for hosts of every size; only lines of one or two words,
which recur by chance, must also be in a share of the host's documents.

Only hashes and lengths of lines are shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.words import Words, is_continuation, text_slices

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: A line is boilerplate in more than this many documents of a host.
MIN_LINE_DOCUMENTS = 10
#: A line of fewer than three words must also be in more than this share of them.
MIN_LINE_SHARE = 0.001
#: A document is rejected if less than this share of its characters remains.
MIN_KEPT_SHARE = 0.5
#: Three words with letters, or six characters of a script that is written without spaces.
_SEVERAL_WORDS = (
    r"^\P{L}*+(?:\p{L}\S*+\s\P{L}*+){2}\p{L}"
    r"|[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{6}"
)
_BLANKS = " \t\n\x0b\x0c\r"
_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True


def _repeated_words(words: Words, n_texts: int) -> np.ndarray:
    """Words of each text in windows of `WINDOW` words that its text has twice or more."""
    windows, start = words.sequences(WINDOW)
    text = words.text[start]
    order = np.lexsort((windows, text))
    same = (windows[order][1:] == windows[order][:-1]) & (text[order][1:] == text[order][:-1])
    repeated = np.zeros(len(order), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    change = np.zeros(len(words.text) + WINDOW, np.int64)
    change[start[repeated]] += 1
    change[start[repeated] + WINDOW] -= 1
    covered = np.cumsum(change)[: len(words.text)] > 0
    return np.bincount(words.text[covered], minlength=n_texts)


def _repeated_lines(text: str) -> int:
    lines = text.split("\n")
    if len(lines) == 1:
        return 0
    lines = [line for line in lines if line.strip(_BLANKS)]
    return len(lines) - len(set(lines))


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add the measures of each whole `text`; a NULL text has no words.

    `n_words` counts runs of characters other than space and U+0009 to U+000D,
    `word_chars` their characters, `n_symbols` the characters `#*$%&|<>`,
    `n_dup_lines` the lines with a word that equal an earlier line, and
    `n_repeat_words` the words in 8-word windows that the text has twice or more.
    """
    names = [field.split()[0] for field in _MEASURES.split(", ")]
    kept = docs.drop(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, found = batch.column("text"), []
            for texts in text_slices(column):
                words, n = Words(texts), len(texts)
                bounds = np.append(texts.starts, len(texts.data))
                count = lambda marks: np.diff(np.append(0, np.cumsum(marks))[bounds])
                part = column.slice(texts.first_row, n).to_pylist()
                found.append(
                    np.column_stack(
                        [
                            words.counts,
                            count(words.inside & ~is_continuation(texts.data)),
                            count(_SYMBOL[texts.data]),
                            [_repeated_lines(t or "") for t in part],
                            _repeated_words(words, n),
                        ]
                    )
                )
            table = np.concatenate(found) if found else np.zeros((0, len(names)), np.int64)
            columns = [pa.array(table[:, i].astype(np.int64)) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *names])

    schema = kept.select("*", *(F.lit(0).cast("long").alias(name) for name in names)).schema
    return kept.mapInArrow(run, schema)


def _lines(text) -> F.Column:
    """Position, hash and length of each line with a character that isn't white space.

    The last bit of a hash tells whether the line has several words.
    """
    normalised = lambda line: F.regexp_replace(F.regexp_replace(F.lower(F.trim(line)), r"\d+", "0"), r"\s+", " ")
    several = lambda line: line.rlike(_SEVERAL_WORDS).cast("long")
    hashed = lambda line: F.xxhash64(normalised(line)).bitwiseAND(F.lit(-2)).bitwiseOR(several(line))
    lines = F.transform(
        F.split(text, "\n"),
        lambda line, i: F.struct(i.alias("position"), hashed(line).alias("line"), F.length(F.trim(line)).alias("length")),
    )
    return F.filter(lines, lambda line: line["length"] > 0)


def find_boilerplate(docs: DataFrame, host: str = "source") -> DataFrame:
    """Lines to remove from each distinct text of each host, and the share of its characters that stays.

    Returns host, text_key, removed_lines (positions from 0) and kept_share,
    with a row for each text that loses a line. Rows without a host form a host
    of their own, with the empty name.
    """
    texts = (
        docs.select(
            F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
            F.md5("text").alias("text_key"),
            _lines(F.col("text")).alias("lines"),
        )
        .where("size(lines) > 0")
        .dropDuplicates(["host", "text_key"])
    )
    found = texts.select("host", "text_key", F.inline("lines"))
    first = F.array_distinct(F.transform("lines", lambda line: line["line"]))
    limits = texts.groupBy("host").agg((F.count("*") * MIN_LINE_SHARE).alias("by_chance"))
    frequent = (
        texts.select("host", F.explode(first).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > MIN_LINE_DOCUMENTS)
        .join(limits, "host")
        .where("line & 1 = 1 or n > by_chance")
        .select("host", "line")
    )
    removed = (
        found.join(frequent, ["host", "line"])
        .groupBy("host", "text_key")
        .agg(F.array_sort(F.collect_list("position")).alias("removed_lines"), F.sum("length").alias("removed"))
    )
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + line["length"])
    return texts.select("host", "text_key", total.alias("total")).join(removed, ["host", "text_key"]).select(
        "host", "text_key", "removed_lines", (1 - F.col("removed") / F.col("total")).alias("kept_share")
    )


def apply_quality_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """Add the measures of `measure_texts` and the verdict of the rules, replacing columns of those names.

    `base_failed`: fewer than 20 words, or over 30 percent of them in repeated
    windows; true for NULL and empty texts. `removed_lines`: positions of
    boilerplate lines; `remaining_text()` gives the text without them. `kept`:
    the text passes the base rules and keeps at least half of its characters.
    Repeated rows get the same verdict each.
    """
    measured = measure_texts(docs.drop("removed_lines", "kept_share", "base_failed", "kept"))
    keyed = measured.select(
        F.struct("*").alias("row"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.md5("text").alias("text_key")
    )
    failed = (F.col("row.n_words") < MIN_WORDS) | (100 * F.col("row.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("row.n_words"))
    share = F.coalesce("kept_share", F.lit(1.0))
    return keyed.join(find_boilerplate(docs, host), ["host", "text_key"], "left").select(
        "row.*",
        "removed_lines",
        share.alias("kept_share"),
        failed.alias("base_failed"),
        (~failed & (share >= MIN_KEPT_SHARE)).alias("kept"),
    )


def remaining_text() -> F.Column:
    """The text of a row that `apply_quality_rules` gave, without its boilerplate lines."""
    stays = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("removed_lines", i))
    return F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n"))

"""Document fingerprints after the I-Match idea: hashes of the terms that tell documents apart.

The lexicon holds the terms in a band of inverse document frequency, counted
over all documents: neither terms that most texts share nor rare ones such as
misspellings. A text's distinct lexicon terms are sorted and hashed for each of
several random subsets of the lexicon. Subsets range from dense to sparse: a
dense one changes with any edit, a sparse one survives large edits, so the
share of subsets on which two texts agree tells how alike they are.

The band's lower limit is a share of all documents, so the lexicon can't hold
more terms than a mean document has, divided by that share, however large the
corpus is. It is kept as a bitmap of term hashes of fixed size.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Shares of documents between which a term's document frequency lies.
MIN_SHARE = 0.0005
MAX_SHARE = 0.1
BITMAP_BITS = 20
#: Chains of subsets; each subset of a chain holds about half of the terms of the one before it:
#: those in whose hash one more of these bits is zero.
_RANDOM = random.Random(11)
CHAINS = [_RANDOM.sample(range(BITMAP_BITS, 63), 10) for _ in range(4)]
SUBSETS = sum(map(len, CHAINS))
DIGITS = 4
_NO_TERMS = "-" * DIGITS


def text_terms(text: Column) -> Column:
    """Sorted hashes of the distinct lower-case terms (runs without white space) of a text; none for NULL."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda word: word != "")
    return F.array_sort(F.array_distinct(F.transform(words, lambda word: F.xxhash64(word))))


def build_lexicon(docs: DataFrame, min_share: float = MIN_SHARE, max_share: float = MAX_SHARE) -> list[int]:
    """Bitmap of the terms of `docs` (text) in the band, as 64-bit words; its size is the same for any corpus."""
    total = docs.count()
    counted = docs.select(F.explode(text_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    band = counted.where(F.col("n").between(min_share * total, max_share * total))
    place = F.col("term").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
    bits = band.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(term & 63 as int))")).alias("bits")
    )
    words = {row.word: row.bits for row in bits.toLocalIterator()}  # 2 ** (BITMAP_BITS - 6) rows at most
    return [words.get(i, 0) for i in range(1 << (BITMAP_BITS - 6))]


def fingerprint(text: Column, lexicon: list[int]) -> Column:
    """The fingerprint of a text: `DIGITS` hexadecimal digits for each subset, dashes where it has no term.

    A text without any term in the lexicon is described by all its terms.
    """
    bitmap = F.expr(f"array({','.join(f'{word}L' if word != -(1 << 63) else 'bigint(-9223372036854775808)' for word in lexicon)})")
    at = lambda term: F.get(bitmap, F.shiftright(term.bitwiseAND(F.lit((1 << BITMAP_BITS) - 1)), 6).cast("int"))
    known = lambda terms: F.filter(terms, lambda t: F.getbit(at(t), t.bitwiseAND(F.lit(63)).cast("int")) == 1)

    # A step over a one-element array names a value, so that it is computed once.
    step = lambda value, then: F.transform(F.array(value), then)[0]

    def digits(terms: Column) -> Column:
        whole = F.lpad(F.lower(F.hex(F.xxhash64(terms))), 16, "0")
        return F.when(F.size(terms) == 0, _NO_TERMS).otherwise(F.right(whole, F.lit(DIGITS)))

    def chain(terms: Column, bits: list[int]) -> Column:
        chosen = F.filter(terms, lambda term: term.bitwiseAND(F.lit(1 << bits[0])) == 0)
        rest = lambda own: F.concat(digits(own), chain(own, bits[1:])) if bits[1:] else digits(own)
        return step(chosen, rest)

    def hashed(terms: Column) -> Column:
        return F.concat(*(chain(terms, bits) for bits in CHAINS))

    def of_lexicon(terms: Column) -> Column:
        return step(known(terms), lambda own: step(F.when(F.size(own) > 0, own).otherwise(terms), hashed))

    return step(text_terms(text), of_lexicon)


def likeness(one: Column, other: Column) -> Column:
    """Share of the subsets on which two fingerprints agree, among those where either text has a term; 1 if none has."""
    part = lambda text, i: F.substr(text, F.lit(1 + DIGITS * i), F.lit(DIGITS))
    pairs = [(part(one, i), part(other, i)) for i in range(SUBSETS)]
    used = sum(((a != _NO_TERMS) | (b != _NO_TERMS)).cast("int") for a, b in pairs)
    agreed = sum(((a == b) & (a != _NO_TERMS)).cast("int") for a, b in pairs)
    return F.when(used == 0, 1.0).otherwise(agreed / used)


def followers(keys: DataFrame) -> DataFrame:
    """For each row of `keys` (id, text_key, n_chars), distinct by its first two columns, the row that comes before it.

    Rows are ordered by descending id, then text_key; the last comes before the
    first. Adds before_id, before_text_key and before_chars.
    """
    names = ["id", "text_key", "n_chars"]
    row = F.struct(*names)
    order = [F.desc("id"), F.desc("text_key")]
    ranges = keys.repartitionByRange(*order).select(row.alias("row"), F.spark_partition_id().alias("part")).checkpoint()
    last = ranges.groupBy("part").agg(F.min("row").alias("last"))
    # One row for each partition: the end of the one before it, or of all for the first.
    ends = last.select(
        "part",
        F.coalesce(F.lag("last").over(Window.orderBy("part")), F.min("last").over(Window.partitionBy())).alias("end"),
    )
    inside = F.lag("row").over(Window.partitionBy("part").orderBy(F.desc("row")))
    found = ranges.withColumn("inside", inside).join(ends, "part").withColumn("before", F.coalesce("inside", "end"))
    return found.select("row.*", *(F.col(f"before.{n}").alias(f"before_{n.removeprefix('n_')}") for n in names))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How far fingerprints survive an edit that replaces the second half of each text.

    The last half of the characters gives way to the beginning of the next
    document, by descending doc_id; the first follows the last. Returns doc_id,
    n_chars, edited (the text), fingerprint, edited_fingerprint, near_edited and
    near_next. NULL texts count as empty; rows without an id come last. A
    repeated row counts as one document, and gets its result each time.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"),
        F.xxhash64(text).alias("text_key"),
        text.alias("text"),
        F.length(text).cast("long").alias("n_chars"),
    )
    lexicon = build_lexicon(docs)
    keys = followers(rows.select("id", "text_key", "n_chars").distinct()).checkpoint()
    printed = rows.withColumn("fingerprint", fingerprint(F.col("text"), lexicon))
    own = printed.join(keys, ["id", "text_key", "n_chars"])
    copy = F.row_number().over(Window.partitionBy("id", "text_key", "n_chars").orderBy("doc_id"))
    given = (
        own.withColumn("copy", copy)
        .where("copy = 1")
        .select(
            F.col("before_id").alias("id"),
            F.col("before_text_key").alias("text_key"),
            F.col("before_chars").alias("n_chars"),
            F.expr("left(text, cast(before_chars div 2 as int))").alias("beginning"),
            F.col("fingerprint").alias("next_fingerprint"),
        )
    )
    edited = F.concat(F.expr("left(text, cast(n_chars - n_chars div 2 as int))"), F.col("beginning"))
    result = own.join(given, ["id", "text_key", "n_chars"]).select(
        "doc_id", "n_chars", edited.alias("edited"), "fingerprint", "next_fingerprint", fingerprint(edited, lexicon).alias("edited_fingerprint")
    )
    return result.select(
        "doc_id",
        "n_chars",
        "edited",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )

"""Telling lines apart by their keys without shuffling them.

Chosen keys are marked by hash in a bitmap that every task gets. Its size is
fixed, so a few other keys share a mark with a chosen one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap: 16 MB, however many keys are marked.
_MARKS = 1 << 27
#: 64-bit words in each row of the bitmap.
_WORDS = 8


def _place(key_hash: Column) -> tuple[Column, Column, Column]:
    """Row, word and bit of a key's mark."""
    mark = F.pmod(key_hash, F.lit(_MARKS))
    return F.shiftright(mark, 9), F.shiftright(mark, 6).bitwiseAND(_WORDS - 1).cast("int"), mark.bitwiseAND(63).cast("int")


def mark_keys(lines: DataFrame, keys: Sequence[str], hashes: DataFrame, name: str) -> DataFrame:
    """Add the column `name`, which is false only for lines whose key isn't chosen.

    `hashes` has one column, the `xxhash64` of each chosen key, or its last 27 bits or more.
    """
    row, word, bit = _place(F.col(hashes.columns[0]))
    chosen = hashes.select(row.alias("_row"), word.alias("_word"), bit.alias("_bit"))
    one = F.expr("shiftleft(1L, _bit)")
    words = [F.coalesce(F.bit_or(F.when(F.col("_word") == k, one)), F.lit(0)).alias(f"_word_{k}") for k in range(_WORDS)]
    marks = chosen.groupBy("_row").agg(*words)
    row, word, bit = _place(F.xxhash64(*keys))
    found = lines.withColumn("_row", row).join(F.broadcast(marks), "_row", "left")
    marked = F.getbit(F.get(F.array(*[f"_word_{k}" for k in range(_WORDS)]), word), bit) == 1
    return found.select(*lines.columns, F.coalesce(marked, F.lit(False)).alias(name))

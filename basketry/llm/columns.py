"""Keeping a caller's columns apart from those that an operator works with."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, used: Sequence[str], replaced: Sequence[str] = ()) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """The `used` columns of `docs` with all others in one struct, `others`, so that no name can clash.

    Also returns a function that gives a result its columns back, in their
    order, and adds the columns named to it. `replaced` columns are left out.
    """
    names = [c for c in docs.columns if c not in replaced]
    others = [c for c in names if c not in used]

    def bring_back(result: DataFrame, *added: str) -> DataFrame:
        return result.select(*(F.col(c) if c in used else F.col("others")[c].alias(c) for c in names), *added)

    return docs.select(*used, F.struct(*others or [F.lit(0)]).alias("others")), bring_back

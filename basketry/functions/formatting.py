"""Exact ratios and their display text, as Spark column expressions.

Reports show ratios as text such as ``1,234.50%``: two decimals, comma
thousands separators, halves rounded away from zero. Rounding a double loses
exact halves (1/800 is 0.125%, which must show as ``0.13%``), and
`format_number` rounds halves to even. So the text is built from the exact
operands: both are scaled to integers, the rounded hundredths are found with
integer division, and only the already-rounded decimal is formatted.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WIDE = T.DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_integer(c: Column | str, scale: int = 0) -> Column:
    """The value times 10**scale as a `decimal(38,0)`; exact for 2-place money and counts."""
    c = _col(c)
    if scale:
        c = c * F.lit(10**scale)
    return c.cast(_WIDE)


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when den is 0 or either side is NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def _rounded_hundredths(num: Column, den: Column, factor: int) -> Column:
    """round_half_away(factor * 100 * num / den) for integer-valued decimals, signed."""
    a = F.abs(num)
    b = F.abs(den)
    # floor((2 * factor * 100 * |a| + |b|) / (2 * |b|)) is |x| rounded half up;
    # subtracting the remainder first keeps the decimal division exact.
    d = F.when(b != 0, (F.lit(2) * b).cast(_WIDE))
    mag = (F.lit(2 * factor * 100) * a + b).cast(_WIDE)
    q = ((mag - F.pmod(mag, d)) / d).cast(_WIDE)
    return q * F.signum(num).cast("int") * F.signum(den).cast("int")


def _as_text(hundredths: Column, suffix: str) -> Column:
    value = (hundredths.cast(_WIDE) / F.lit(100)).cast(T.DecimalType(38, 2))
    text = F.format_number(value, 2)
    return F.concat(text, F.lit(suffix)) if suffix else text


def percent_text(num: Column | str, den: Column | str, scale: int = 0) -> Column:
    """Text of 100 * num / den, e.g. ``-63.16%``; NULL when den is 0 or NULL.

    `scale` is the number of decimal places of the operands (2 for money); both
    operands are scaled to whole numbers before the exact division.
    """
    a = exact_integer(num, scale)
    b = exact_integer(den, scale)
    return _as_text(_rounded_hundredths(a, b, 100), "%")


def fixed_text(num: Column | str, den: Column | str, scale: int = 0) -> Column:
    """Text of num / den with two decimals, halves away from zero, e.g. ``2.33``."""
    a = exact_integer(num, scale)
    b = exact_integer(den, scale)
    return _as_text(_rounded_hundredths(a, b, 1), "")


def share_at_least(count: Column | str, total: Column | str, share: float) -> Column:
    """count / total >= share, compared exactly in integers.

    `share` is read as the decimal it is written as (0.02 means 1/50), so a
    count exactly on the threshold always passes.
    """
    frac = Fraction(str(share))
    return _col(count).cast(_WIDE) * F.lit(frac.denominator) >= _col(total).cast(_WIDE) * F.lit(
        frac.numerator
    )


def minimum_count(total: int, share: float) -> int:
    """The least whole count c with c / total >= share."""
    frac = Fraction(str(share)) * total
    whole = frac.numerator // frac.denominator
    return whole if whole == frac else whole + 1

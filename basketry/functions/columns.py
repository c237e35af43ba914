"""Column expressions shared by the operators: calendar fields, markers, lags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.schema import CANCEL_MARKER


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(date: Column | str) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(_col(date), "yyyy-MM")


def day_of_week(date: Column | str) -> Column:
    """English three-letter day name, 'Mon' to 'Sun'."""
    return F.date_format(_col(date), "EEE")


def has_marker(transaction_no: Column | str, marker: str = CANCEL_MARKER) -> Column:
    """The transaction number contains the cancellation marker, in either letter case.

    NULL numbers give NULL, which filters treat as false.
    """
    return F.lower(_col(transaction_no)).contains(marker.lower())


def is_cancelled_strict(marker: str = CANCEL_MARKER) -> Column:
    """Marker in the number and quantity <= 0; NULL in either column fails."""
    return F.coalesce(has_marker("transaction_no", marker) & (F.col("quantity") <= 0), F.lit(False))


def is_cancelled_any(marker: str = CANCEL_MARKER) -> Column:
    """Marker in the number or quantity <= 0; a NULL column fails only its own test."""
    return F.coalesce(has_marker("transaction_no", marker), F.lit(False)) | F.coalesce(
        F.col("quantity") <= 0, F.lit(False)
    )


def lag_hours(loaded_at: Column | str, date: Column | str) -> Column:
    """Hours from 00:00 UTC of `date` to the `loaded_at` instant, with fractions.

    Both sides are taken as epoch offsets, so the session time zone plays no part.
    """
    micros = F.unix_micros(_col(loaded_at)) - F.unix_date(_col(date)).cast("long") * F.lit(86_400_000_000)
    return micros.cast("double") / F.lit(3_600_000_000.0)


def month_index(ym: Column | str) -> Column:
    """Months since year 0 of a 'yyyy-MM' string; differences give whole months apart."""
    c = _col(ym)
    return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")

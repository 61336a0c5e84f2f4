"""Ratios, shares and rounding with the semantics reports rely on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """num / den as a double; null when the denominator is zero or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(num, den, scale: int | None = None) -> Column:
    """100 * num / den as a double, optionally rounded half-to-even."""
    value = F.lit(100.0) * ratio(num, den)
    return F.bround(value, scale) if scale is not None else value


def growth_pct(new, old, scale: int = 2) -> Column:
    """(new / old - 1) * 100, rounded half-to-even; null when old is zero."""
    return F.bround((ratio(new, old) - F.lit(1.0)) * F.lit(100.0), scale)


def format_value(c, style: str, decimals: int = 2) -> Column:
    """Display text for a figure: ``percent`` (``12.35%``), ``thousands`` (``1,234,568``),
    ``decimal`` (``1,234.57``) or ``date`` (``2017-11-24``)."""
    col = _col(c)
    if style == "percent":
        return F.concat(F.format_number(col, decimals), F.lit("%"))
    if style == "thousands":
        return F.format_number(col, 0)
    if style == "decimal":
        return F.format_number(col, decimals)
    if style == "date":
        return F.date_format(col, "yyyy-MM-dd")
    raise ValueError(f"unknown style {style!r}")

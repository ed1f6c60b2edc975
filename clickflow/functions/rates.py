"""Rate expressions shared by the conversion metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` places, halves away from zero.

    Scaling first and rounding to an integer keeps ties such as
    99.525 (total 4000, dropped 19) at 99.53, as decimal arithmetic would.
    """
    scale = float(10**digits)
    return F.round(x * F.lit(scale)) / F.lit(scale)


def conversion_rate(total: str | Column, dropped: str | Column, digits: int | None = 2) -> Column:
    """``(total - dropped) / total * 100`` in doubles; NULL when total is 0.

    ``digits=None`` leaves the rate unrounded.
    """
    t = (F.col(total) if isinstance(total, str) else total).cast("double")
    d = (F.col(dropped) if isinstance(dropped, str) else dropped).cast("double")
    rate = F.try_divide(t - d, F.nullif(t, F.lit(0.0))) * F.lit(100.0)
    return rate if digits is None else round_half_away(rate, digits)


def percentage(part: str | Column, whole: str | Column) -> Column:
    """``part / whole * 100`` in doubles; NULL when ``whole`` is 0 or NULL."""
    p = (F.col(part) if isinstance(part, str) else part).cast("double")
    w = (F.col(whole) if isinstance(whole, str) else whole).cast("double")
    return F.try_divide(p, F.nullif(w, F.lit(0.0))) * F.lit(100.0)

"""Null-safe numeric helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: Column | str) -> Column:
    """The value as a double, with NaN turned into null."""
    c = col_of(c).cast("double")
    return F.when(~F.isnan(c), c)


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; null stays null (least/greatest alone would skip nulls)."""
    return F.when(c.isNotNull(), F.least(F.lit(float(hi)), F.greatest(F.lit(float(lo)), c)))


def sigmoid(c: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


def all_not_null(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & col_of(c).isNotNull()
    return cond


TWO_PI = 2.0 * math.pi

"""Cutting rows into ranges of a time or number, so that no task gets all rows of a frequent key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def range_width(df: DataFrame, column: str, n: int) -> float:
    """The width at which about ``n`` ranges hold nearly all rows. A few far values don't widen the ranges."""
    found = df.select(F.col(column).cast("double").alias("at")).approxQuantile("at", [0.01, 0.99], 0.005)
    return max((found[1] - found[0]) / max(n, 1), 1e-6) if found else 1.0


def range_number(column: str, width: float) -> Column:
    """The range a row falls in. It depends on the row's value alone, so every plan agrees on it."""
    return F.floor(F.col(column).cast("double") / F.lit(width))

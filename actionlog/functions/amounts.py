"""Sums of amounts that don't overflow.

A dirty record may hold any 64-bit amount, so two of them can exceed what a
64-bit sum holds. Sums are therefore taken as decimals of 38 digits.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def exact_sum(amount: str) -> Column:
    """The sum as a decimal, for sums that are summed up further."""
    return F.sum(F.col(amount).cast("decimal(38,0)"))


def total(amount: str, window: WindowSpec | None = None) -> Column:
    """The sum as a 64-bit integer, over a window if given; NULL where it doesn't fit."""
    exact = exact_sum(amount)
    return (exact.over(window) if window else exact).try_cast("bigint")

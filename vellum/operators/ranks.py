"""Exact order statistics of a column without sorting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGIT_BITS = 16


def nth_prefix(df: DataFrame, column: str, n: int, bits: int = 64) -> tuple[int, int] | None:
    """The upper ``bits`` of a BIGINT column's ``n``-th smallest value, and n's rank among those that share them.

    None if the column has fewer than ``n`` values; nulls are left out. The
    value is found 16 bits at a time: each step counts the rows by their next
    digit, at most 65,536 counts, and goes on with the digit that holds the
    n-th row. ``df`` is read once a step, so it should be cheap to compute.
    """
    value = F.col(f"`{column}`").cast("long")
    rows, found = df.where(value.isNotNull()).select(value.alias("v")), None
    for shift in range(64 - DIGIT_BITS, 63 - bits, -DIGIT_BITS):
        part = rows if found is None else rows.where(
            F.shiftright("v", shift + DIGIT_BITS) == F.lit(found))
        for digit, count in sorted(part.groupBy(F.shiftright("v", shift)).count().collect()):
            if n <= count:
                found = digit
                break
            n -= count
        else:
            return None
    return found, n


def nth_smallest(df: DataFrame, column: str, n: int) -> int | None:
    """The ``n``-th smallest value (from 1) of a BIGINT column, None if it has fewer."""
    found = nth_prefix(df, column, n)
    return found and found[0]

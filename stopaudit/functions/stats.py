"""Rate and interval expressions for grouped binary outcomes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def share_true(c: Column) -> Column:
    """Share of true among non-null values of a boolean column; null when all are null."""
    return F.avg(c.cast("double"))


def count_true(c: Column) -> Column:
    """Number of rows where a boolean column is true."""
    return F.count_if(c)


def pct(c: Column) -> Column:
    return c * F.lit(100.0)


def wald_half_width(p: Column, n: Column, z: float) -> Column:
    """Normal-approximation half-width ``z * sqrt(p (1 - p) / n)``; null when p is null."""
    return F.lit(z) * F.sqrt(F.try_divide(p * (F.lit(1.0) - p), n.cast("double")))


def rank_in(c: Column, order: tuple[str, ...]) -> Column:
    """1-based position of the value in ``order``, 0 when absent."""
    return F.array_position(F.array(*[F.lit(v) for v in order]), c).cast("int")


def season_of_month(month: Column) -> Column:
    """Spring 3-5, Summer 6-8, Fall 9-11, Winter for every other value."""
    return (F.when(month.between(3, 5), "Spring")
            .when(month.between(6, 8), "Summer")
            .when(month.between(9, 11), "Fall")
            .otherwise("Winter"))

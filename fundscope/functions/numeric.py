"""Number expressions: exact money sums, safe division and fixed-edge buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den`` that is null (not an error under ANSI mode) when ``den`` is 0 or null."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def cents(price: str | Column) -> Column:
    """A two-decimal money value as an exact whole number of cents (long).

    Sums of cents are exact and independent of the order in which rows arrive, so a rollup gives
    the same bits on every partitioning; divide by 100 only at the end.
    """
    return F.round(col_(price) * F.lit(100)).cast("long")


def from_cents(c: str | Column) -> Column:
    return col_(c).cast("double") / F.lit(100.0)


# Edges of the requested-cost buckets: below 0 is bucket 0, then [0,50), [50,100), [100,250),
# [250,500), [500,1000) are 1..5, 1000 and above is 6, null or NaN is 7.
COST_BUCKET_EDGES = [0.0, 50.0, 100.0, 250.0, 500.0, 1000.0]


def bucketize(value: str | Column, edges: list[float]) -> Column:
    """Index of the half-open interval of ``edges`` holding ``value``.

    Below the first edge gives 0, ``[edges[i], edges[i+1])`` gives ``i+1``, the last edge and above
    give ``len(edges)``; null or NaN give ``len(edges) + 1``.
    """
    v = col_(value).cast("double")
    expr = F.when(v.isNull() | F.isnan(v), F.lit(len(edges) + 1))
    expr = expr.when(v < F.lit(edges[0]), F.lit(0))
    for i in range(1, len(edges)):
        expr = expr.when(v < F.lit(edges[i]), F.lit(i))
    return expr.otherwise(F.lit(len(edges))).cast("int")

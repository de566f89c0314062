"""Approval rates by key, their benchmark, top and bottom groups, and teacher counts.

Rates are a two-level aggregation: applications are first deduplicated on ``id`` (repeated rows
are copies), then grouped by the key with partial aggregation. The benchmark (mean of group
rates, each group weighing one) is a scalar subquery over the small grouped table, evaluated once
and attached as a constant, never a window over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approval_rates(labelled: DataFrame, key: str) -> DataFrame:
    """ttl_approved, num and prop_approved = ttl_approved / num per value of ``key``.

    A missing key is its own group. ``labelled`` must hold one row per application.
    """
    g = labelled.groupBy(key).agg(
        F.sum("project_is_approved").cast("long").alias("ttl_approved"),
        F.count(F.lit(1)).alias("num"))
    return g.select(key, "ttl_approved", "num",
                    (F.col("ttl_approved") / F.col("num")).alias("prop_approved"))


def with_benchmark(rates: DataFrame) -> DataFrame:
    """Attach avg_approved (unweighted mean of group rates) and ``above = prop_approved > avg``."""
    bench = rates.agg(F.avg("prop_approved")).scalar()
    return rates.select("*", bench.alias("avg_approved")).select(
        "*", (F.col("prop_approved") > F.col("avg_approved")).alias("above"))


def ranked_groups(rates: DataFrame, key: str, min_num: int = 100, n: int = 20,
                  highest: bool = True) -> DataFrame:
    """The ``n`` groups with the highest (or lowest) rate among those with more than ``min_num``
    applications; ties by key ascending with a missing key last. ``rank`` is 1..n.

    The sort and limit run as a distributed top-n (each partition keeps its best ``n``).
    """
    order = F.desc("prop_approved") if highest else F.asc("prop_approved")
    top = rates.where(F.col("num") > min_num).orderBy(order, F.asc_nulls_last(key)).limit(n)
    w = Window.orderBy(order, F.asc_nulls_last(key))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "num", "prop_approved")


def rate_distribution(rates: DataFrame) -> DataFrame:
    """Number of groups having each exact rate (equal quotients are equal doubles)."""
    return rates.groupBy("prop_approved").agg(F.count(F.lit(1)).alias("count"))


def top_counts_with_ties(labelled: DataFrame, key: str, n: int = 10) -> DataFrame:
    """Groups whose row count is at least the n-th largest count (ties at the cut are kept)."""
    counts = labelled.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    cut = counts.orderBy(F.desc("count")).limit(n).agg(F.min("count")).scalar()
    return counts.where(F.col("count") >= cut)


def exact_distinct(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Exact number of distinct values, a missing value counting as one value."""
    return df.agg((F.count_distinct(column) + F.max(F.col(column).isNull().cast("long"))).alias(alias)).select(
        F.coalesce(F.col(alias), F.lit(0)).cast("long").alias(alias))


def approx_distinct(df: DataFrame, column: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values (fixed-size sketch per partition)."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("long").alias(alias))

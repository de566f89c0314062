"""Distributed running totals and dense ranks over an ordered key.

Spark's windows without a partition key (or with a key that holds a third of all rows) run in one
task. These helpers keep ordered computations parallel instead:

1. range-partition the rows on ``(group, order)`` into a fixed number of partitions, so each
   partition is a contiguous slice of the global order and a hot group spans many partitions;
2. total each (partition, group) block - a group spans a run of consecutive partitions, so this
   table has at most partitions + groups rows;
3. turn those block totals into offsets with a window over the small block table;
4. add each row's running total inside its own block (a window keyed by partition and group,
   whose size is bounded by the range partition size).

Range bounds come from sampling and are not reproducible between two executions of the same
plan, so the partition-tagged rows are checkpointed (reliably, to the session's checkpoint folder)
before the block totals and the row totals read them: both see exactly the same blocks, and a
lost executor re-reads the checkpoint instead of re-partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.session import checkpoint_root


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_totals(df: DataFrame, group_cols: list[str], order_cols: list[str | Column],
                   value_cols: list[str], inclusive: bool = False,
                   num_partitions: int | None = None, prefix: str = "cum_") -> DataFrame:
    """Add ``prefix + v`` = sum of ``v`` over rows of the same group that come earlier in order.

    Rows must be unique on ``group_cols + order_cols`` (aggregate first) so that "earlier" is
    well defined. With ``inclusive`` the row's own value is included.
    """
    n = _num_partitions(df, num_partitions)
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(n, *[F.col(g) for g in group_cols], *order_exprs)
              .withColumn("_blk", F.spark_partition_id())
              .checkpoint(eager=True))
    blocks = ranged.groupBy("_blk", *group_cols).agg(*[F.sum(v).alias(f"_b_{v}") for v in value_cols])
    w_blocks = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "_blk", *group_cols,
        *[F.coalesce(F.sum(f"_b_{v}").over(w_blocks), F.lit(0)).alias(f"_o_{v}") for v in value_cols])
    end = 0 if inclusive else -1
    w_rows = Window.partitionBy("_blk", *group_cols).orderBy(*order_exprs).rowsBetween(Window.unboundedPreceding, end)
    local = ranged.select("*", *[F.coalesce(F.sum(v).over(w_rows), F.lit(0)).alias(f"_l_{v}") for v in value_cols])
    offsets = offsets.select(F.col("_blk").alias("_blk_o"), *[F.col(g).alias(f"_g_{g}") for g in group_cols],
                             *[f"_o_{v}" for v in value_cols])
    cond = [local["_blk"] == offsets["_blk_o"]] + [local[g].eqNullSafe(offsets[f"_g_{g}"]) for g in group_cols]
    joined = local.join(offsets, on=cond, how="inner")
    out = joined.select(
        *[local[c] for c in df.columns],
        *[(F.col(f"_o_{v}") + F.col(f"_l_{v}")).alias(prefix + v) for v in value_cols])
    return out


def dense_codes(df: DataFrame, group_cols: list[str], order_col: str, code_col: str = "code",
                num_partitions: int | None = None) -> DataFrame:
    """Number the distinct values of ``order_col`` within each group 0..k-1 in ascending order.

    Strings compare by code point (Spark compares UTF-8 bytes, which orders the same way).
    """
    distinct = df.select(*group_cols, order_col).dropDuplicates([*group_cols, order_col]).withColumn("_one", F.lit(1))
    ranked = running_totals(distinct, group_cols, [order_col], ["_one"], num_partitions=num_partitions, prefix="_rank")
    return ranked.select(*group_cols, order_col, F.col("_rank_one").cast("int").alias(code_col))

"""How far the values of a column differ between two sets of rows.

Values are counted first, with partial sums in every task, so what is compared grows with the distinct values of
the columns and not with the rows; a value that most rows hold is one row of the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.functions.numeric import safe_div
from fundscope.operators.ordered import running_totals
from fundscope.session import checkpoint_root


def _counted(values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows per (column_name, value) on each side, and per column_name."""
    checkpoint_root(values.sparkSession)
    sides = [F.count_if("in_train").alias("train"), F.count_if(~F.col("in_train")).alias("test")]
    counts = values.where("value is not null").groupBy("column_name", "value").agg(*sides).checkpoint()
    return counts, counts.groupBy("column_name").agg(F.sum("train").alias("n_train"), F.sum("test").alias("n_test"))


def category_drift(values: DataFrame) -> DataFrame:
    """``(column_name, n_train, n_test, distance, unseen_share)`` of long-form values ``(in_train, column_name, value)``.

    The distance is half the sum of the differences between a value's shares on both sides; ``unseen_share`` is the
    share of the other side's rows whose value no row of ``in_train`` holds. Null values are left out. Both are null if
    a side they need has no values.
    """
    counts, sizes = _counted(values)
    gap = F.abs(safe_div("train", "n_train") - safe_div("test", "n_test"))
    unseen = F.sum(F.when(F.col("train") == 0, F.col("test")).otherwise(0))
    # One row for each column.
    return counts.join(F.broadcast(sizes), "column_name").groupBy("column_name", "n_train", "n_test").agg(
        F.least(F.sum(gap) / 2, F.lit(1.0)).alias("distance"), safe_div(unseen, "n_test").alias("unseen_share"))


def number_drift(values: DataFrame) -> DataFrame:
    """``(column_name, n_train, n_test, distance)`` of long-form numbers ``(in_train, column_name, value)``: the largest
    difference, over all values, between both sides' shares of rows at or below the value. Nulls are left out, and
    the distance is null if a side has no values."""
    counts, sizes = _counted(values)
    below = running_totals(counts, ["column_name"], ["value"], ["train", "test"], inclusive=True, prefix="upto_")
    gap = F.abs(safe_div("upto_train", "n_train") - safe_div("upto_test", "n_test"))
    return below.join(F.broadcast(sizes), "column_name").groupBy("column_name", "n_train", "n_test").agg(F.max(gap).alias("distance"))

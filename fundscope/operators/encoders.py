"""Categorical encoders: label codes, one-hot and multi-hot indices, and frequency shares.

Encoders work in long form: the application table is unpivoted into ``(id, column_name, value)``
rows, a dictionary ``(column_name, value) -> code`` is fitted on the distinct values, and one join
on ``(column_name, value)`` applies every column's dictionary at once. Dictionaries are numbered
with ``ordered.dense_codes`` (range-partitioned, no single-task window), and the join is left to
adaptive execution: small dictionaries are broadcast at run time, large ones (teacher ids) are
shuffle-joined with skewed partitions split (see ``keyed_lookup``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.functions.text import BROADCAST_BYTES, row_bytes
from fundscope.operators.ordered import dense_codes


def keyed_lookup(long_values: DataFrame, dictionary: DataFrame, value_col: str,
                 max_broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Left-join ``(…, column_name, value_col)`` rows to a per-column dictionary on
    ``(column_name, value_col)``.

    Low-cardinality columns (grade, state, year) put most rows on a handful of keys, which a
    shuffle join would send to a handful of tasks. So the dictionary is split by column: columns
    whose dictionaries are small (bytes checked, one row per column collected) are joined by
    broadcast; the others (teacher ids) by a shuffle join, where adaptive execution splits
    partitions made hot by a prolific teacher.
    """
    sizes = {r["column_name"]: r["n"] for r in
             dictionary.groupBy("column_name").agg(F.sum(row_bytes("column_name", value_col)).alias("n")).collect()}
    small = [c for c, n in sizes.items() if n <= max_broadcast_bytes]
    large = [c for c in sizes if c not in small]
    keys = ["column_name", value_col]
    parts = []
    if small:
        d = dictionary.where(F.col("column_name").isin(small))
        if sum(sizes[c] for c in small) <= max_broadcast_bytes:
            d = F.broadcast(d)
        parts.append(long_values.where(F.col("column_name").isin(small)).join(d, keys, "left"))
    if large:
        parts.append(long_values.where(F.col("column_name").isin(large)).join(
            dictionary.where(F.col("column_name").isin(large)), keys, "left"))
    rest = long_values.where(~F.col("column_name").isin(list(sizes)) | F.col("column_name").isNull())
    cols = long_values.columns + [c for c in dictionary.columns if c not in keys]
    out = None
    for part in parts:
        part = part.select(*cols)
        out = part if out is None else out.unionByName(part)
    filler = rest.select(*long_values.columns, *[F.lit(None).cast(t).alias(c) for c, t in dictionary.dtypes
                                                  if c not in keys])
    return filler if out is None else out.unionByName(filler)


def unpivot(df: DataFrame, columns: dict[str, Column], keep: list[str] | None = None) -> DataFrame:
    """Long form ``(keep..., column_name, value)`` of named value expressions (values as text)."""
    keep = keep or ["id"]
    arr = F.array(*[F.struct(F.lit(name).alias("column_name"), expr.cast("string").alias("value"))
                    for name, expr in columns.items()])
    return df.select(*keep, F.explode(arr).alias("_kv")).select(*keep, "_kv.column_name", "_kv.value")


def fit_codes(long_values: DataFrame) -> DataFrame:
    """Dictionary ``(column_name, value, code)``: distinct values of each column numbered 0..k-1
    in code-point order."""
    return dense_codes(long_values, ["column_name"], "value", "code")


def label_codes(long_values: DataFrame) -> DataFrame:
    """``(id, column_name, code)`` for long-form values, fitting the dictionary on the same rows."""
    dictionary = fit_codes(long_values)
    return keyed_lookup(long_values, dictionary, "value").select("id", "column_name", "value", "code")


def multi_hot(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``(id, column_name, token, feature_index)`` for the distinct tokens of array-valued columns;
    ``feature_index`` numbers each column's distinct tokens in code-point order."""
    arr = F.array(*[F.struct(F.lit(name).alias("column_name"), expr.alias("tokens"))
                    for name, expr in columns.items()])
    tokens = (df.select("id", F.explode(arr).alias("_c"))
              .select("id", "_c.column_name", F.explode(F.array_distinct("_c.tokens")).alias("token")))
    dictionary = dense_codes(tokens, ["column_name"], "token", "feature_index")
    return keyed_lookup(tokens, dictionary, "token").select("id", "column_name", "token", "feature_index")


def frequency_shares(long_values: DataFrame) -> DataFrame:
    """``(id, column_name, share)``: applications holding the value / applications with a non-null
    value in that column; 0 for a missing value.

    Counts per value are a partial aggregation; the per-column totals are summed from that
    (column, value) table, so no pass over the applications runs twice.
    """
    counts = long_values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    totals = (counts.where(F.col("value").isNotNull()).groupBy("column_name")
              .agg(F.sum("_n").alias("_total")))
    shares = (counts.where(F.col("value").isNotNull()).join(F.broadcast(totals), "column_name")
              .select("column_name", "value", (F.col("_n") / F.col("_total")).alias("share")))
    return (keyed_lookup(long_values, shares, "value")
            .select("id", "column_name", F.coalesce("share", F.lit(0.0)).alias("share")))

"""Per-application rollups of resource lines, and their attachment to applications.

A rollup is one ``groupBy('id').agg(...)``: Spark aggregates each partition first (map-side
combine), so the bulk order that owns a large share of all lines reaches the shuffle as one
partial row per input partition. Money sums are accumulated as exact whole cents, which keeps
them independent of partitioning and arrival order.

The description list is the one part that is not reducible: it is, by definition, one string
per application. Lines are ordered by ``(description, quantity, price)`` because lines carry no
position of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.functions.numeric import COST_BUCKET_EDGES, bucketize, cents, from_cents, safe_div

ROLLUP_COLUMNS = [
    "id", "price_count", "price_sum", "price_min", "price_max", "price_range", "price_mean",
    "price_unique", "quantity_sum", "quantity_min", "quantity_max", "quantity_mean",
    "description_ttl", "mean_price",
]

WIDE_COLUMNS = [
    "id", "items", "quantity", "price", "price_all", "avg_price", "min_quantity", "max_quantity",
    "mean_quantity", "min_price", "max_price", "mean_price", "min_price_all", "max_price_all",
    "mean_price_all", "spread_quantity", "spread_price", "spread_price_all", "price_category",
    "resource_description",
]

WIDE_NUMERIC_COLUMNS = WIDE_COLUMNS[1:-1]


def ordered_descriptions(sep: str) -> Column:
    """All descriptions of the group ('nan' for a missing one), joined by ``sep`` in ascending
    (description, quantity, price) order."""
    lines = F.collect_list(F.struct(
        F.coalesce(F.col("description"), F.lit("nan")).alias("d"),
        F.col("quantity").alias("q"),
        F.col("price").alias("p")))
    return F.array_join(F.transform(F.array_sort(lines), lambda s: s["d"]), sep)


def resource_rollup(resources: DataFrame) -> DataFrame:
    """Price and quantity summary per application id; every line counts, repeats included.

    price_unique counts distinct prices with a missing price as one extra value. mean_price is
    the sum of unit prices over total units (not a weighted mean); divisions by zero give null.
    """
    r = resources.select("id", "description", "quantity", "price", cents("price").alias("_c"))
    agg = r.groupBy("id").agg(
        F.count("price").alias("price_count"),
        F.sum("_c").alias("_price_cents"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
        (F.size(F.collect_set("price")) + F.max(F.col("price").isNull().cast("int"))).alias("price_unique"),
        F.sum("quantity").alias("quantity_sum"),
        F.min("quantity").alias("quantity_min"),
        F.max("quantity").alias("quantity_max"),
        F.avg("quantity").alias("quantity_mean"),
        ordered_descriptions(", ").alias("description_ttl"),
    )
    price_sum = from_cents("_price_cents")
    return agg.select(
        "id",
        "price_count",
        price_sum.alias("price_sum"),
        "price_min",
        "price_max",
        (F.col("price_max") - F.col("price_min")).alias("price_range"),
        safe_div(price_sum, F.col("price_count")).alias("price_mean"),
        F.col("price_unique").cast("long").alias("price_unique"),
        F.col("quantity_sum").cast("long").alias("quantity_sum"),
        "quantity_min",
        "quantity_max",
        "quantity_mean",
        "description_ttl",
        safe_div(price_sum, F.col("quantity_sum")).alias("mean_price"),
    )


def partial_rollup(resources: DataFrame) -> DataFrame:
    """What ``merged_rollup`` needs of some lines of each application: sums and extremes, the distinct prices,
    and the lines themselves for the description list."""
    line = F.struct(F.coalesce("description", F.lit("nan")).alias("d"), F.col("quantity").alias("q"), F.col("price").alias("p"))
    return resources.withColumn("cents", cents("price")).groupBy("id").agg(
        F.count("price").alias("n_price"), F.sum("cents").alias("cents"), F.min("price").alias("price_min"), F.max("price").alias("price_max"),
        F.collect_set("price").alias("prices"), F.bool_or(F.col("price").isNull()).alias("no_price"),
        F.count("quantity").alias("n_quantity"), F.sum("quantity").cast("long").alias("quantity"),
        F.min("quantity").alias("quantity_min"), F.max("quantity").alias("quantity_max"), F.collect_list(line).alias("lines"))


def merged_rollup(parts: DataFrame) -> DataFrame:
    """The rows of ``resource_rollup`` over all lines, from the ``partial_rollup`` of any division of them."""
    whole = parts.groupBy("id").agg(
        *[F.sum(c).alias(c) for c in ("n_price", "cents", "n_quantity", "quantity")],
        *[F.min(c).alias(c) for c in ("price_min", "quantity_min")], *[F.max(c).alias(c) for c in ("price_max", "quantity_max")],
        F.bool_or("no_price").alias("no_price"), *[F.flatten(F.collect_list(c)).alias(c) for c in ("prices", "lines")])
    price_sum = from_cents("cents")
    return whole.select(
        "id", F.col("n_price").alias("price_count"), price_sum.alias("price_sum"), "price_min", "price_max",
        (F.col("price_max") - F.col("price_min")).alias("price_range"), safe_div(price_sum, F.col("n_price")).alias("price_mean"),
        (F.size(F.array_distinct("prices")) + F.col("no_price").cast("int")).cast("long").alias("price_unique"),
        F.col("quantity").alias("quantity_sum"), "quantity_min", "quantity_max",
        safe_div(F.col("quantity").cast("double"), F.col("n_quantity")).alias("quantity_mean"),
        F.array_join(F.transform(F.array_sort("lines"), lambda s: s["d"]), ", ").alias("description_ttl"),
        safe_div(price_sum, F.col("quantity")).alias("mean_price"))


def resource_rollup_wide(resources: DataFrame) -> DataFrame:
    """Second rollup: item count, totals, weighted average price, extremes and means of quantity,
    unit price and line cost (0 where no value), spreads, a cost bucket and the description text."""
    r = resources.select(
        "id", "description", "quantity", "price",
        cents("price").alias("_c"),
        (F.col("quantity").cast("long") * cents("price")).alias("_lc"),
        (F.col("quantity") * F.col("price")).alias("_line"),
    )
    agg = r.groupBy("id").agg(
        F.count("description").alias("items"),
        F.sum("quantity").alias("quantity"),
        F.sum("_c").alias("_price_cents"),
        F.count("_c").alias("_n_price"),
        F.sum("_lc").alias("_line_cents"),
        F.count("_lc").alias("_n_line"),
        F.min("quantity").alias("_min_q"),
        F.max("quantity").alias("_max_q"),
        F.avg("quantity").alias("_mean_q"),
        F.min("price").alias("_min_p"),
        F.max("price").alias("_max_p"),
        F.min("_line").alias("_min_l"),
        F.max("_line").alias("_max_l"),
        ordered_descriptions(" ").alias("resource_description"),
    )
    price = from_cents("_price_cents")
    price_all = from_cents("_line_cents")
    zero = F.lit(0)
    min_q, max_q = F.coalesce("_min_q", zero), F.coalesce("_max_q", zero)
    min_p, max_p = F.coalesce("_min_p", F.lit(0.0)), F.coalesce("_max_p", F.lit(0.0))
    min_l, max_l = F.coalesce("_min_l", F.lit(0.0)), F.coalesce("_max_l", F.lit(0.0))
    return agg.select(
        "id",
        F.col("items").cast("long").alias("items"),
        F.col("quantity").cast("long").alias("quantity"),
        price.alias("price"),
        price_all.alias("price_all"),
        safe_div(price_all, F.col("quantity")).alias("avg_price"),
        min_q.cast("int").alias("min_quantity"),
        max_q.cast("int").alias("max_quantity"),
        F.coalesce("_mean_q", F.lit(0.0)).alias("mean_quantity"),
        min_p.alias("min_price"),
        max_p.alias("max_price"),
        F.coalesce(safe_div(price, F.col("_n_price")), F.lit(0.0)).alias("mean_price"),
        min_l.alias("min_price_all"),
        max_l.alias("max_price_all"),
        F.coalesce(safe_div(price_all, F.col("_n_line")), F.lit(0.0)).alias("mean_price_all"),
        (max_q - min_q).cast("int").alias("spread_quantity"),
        (max_p - min_p).alias("spread_price"),
        (max_l - min_l).alias("spread_price_all"),
        bucketize(price_all, COST_BUCKET_EDGES).alias("price_category"),
        "resource_description",
    )


def attach_rollup(applications: DataFrame, rollup: DataFrame, columns: list[str]) -> DataFrame:
    """Left-join rollup columns to applications on ``id``: applications without lines keep null
    values, and resource ids without an application are dropped (no fan-out: one rollup row per id)."""
    return applications.join(rollup.select("id", *columns), on="id", how="left")

"""Mixes sources to target weights with a token budget that flows down a tree.

The tree's levels are columns, such as domain, language and source. A node's budget is split among
its children by weight. A child whose documents cannot fill its part takes all it can, and its
siblings share what is left over by their weights; only what all siblings together cannot take
flows to the node's own siblings. Every leaf then reads its documents in a seeded order, epoch after
epoch, until its budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.llm.shared import hash_without_key, stored, unused

# Documents of a leaf are first totalled in this many parts of the seeded order, so that no task
# has to sort a large leaf to find where its budget ends.
ORDER_PARTS = 4096


def word_tokens(text: str | Column) -> Column:
    """Number of words between white space: a token measure that needs no tokenizer."""
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")).cast("long")


def split_budget(nodes: DataFrame, parents: list[str], order: list[str]) -> DataFrame:
    """``nodes`` (weight, capacity, parent_budget) with the ``budget`` of each.

    Children fill up in the order of capacity / weight. The first one that has room for its part
    sets the rate, in tokens per weight, that it and all later ones get. Of children with equal
    capacity / weight, the first one has the highest rate.
    """
    siblings = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    by_room = siblings.orderBy(F.col("capacity") / F.col("weight"), *order)
    before, onwards = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    rated = nodes.withColumn("rate", (F.col("parent_budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0)))
                             / F.sum("weight").over(onwards))
    has_room = F.col("capacity") > F.col("rate") * F.col("weight")
    final = -F.min(F.when(has_room, F.struct(F.col("capacity") / F.col("weight"), (-F.col("rate")).alias("rate")))).over(siblings)["rate"]
    budget = F.least(F.col("capacity").cast("double"), F.coalesce(final * F.col("weight"), F.col("capacity").cast("double")))
    return rated.withColumn("budget", budget).drop("rate")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float], share: float,
                 epochs: int) -> DataFrame:
    """``leaves`` (levels, tokens) with the token ``budget`` of each. Nodes that ``weights`` does not
    name weigh 1; nodes of weight 0 or less, and all below them, are left out."""
    rows = leaves.withColumn("capacity", F.col("tokens") * epochs)
    for depth in range(1, len(levels) + 1):
        known = {path: w for path, w in weights.items() if len(path) == depth}
        weight = F.lit(1.0)
        if known:
            table = F.create_map(*[x for path, w in known.items() for x in (F.lit("\x1f".join(path)), F.lit(float(w)))])
            weight = F.coalesce(table[F.concat_ws("\x1f", *levels[:depth])], weight)
        rows = rows.withColumn(f"weight_{depth}", weight).where(F.col(f"weight_{depth}") > 0)
    rows = stored(rows, "mixing-leaves")
    # Never over what there is, so that the rates below stay positive.
    total = rows.agg(F.least(F.sum("tokens") * share, F.sum("capacity").cast("double"))).first()[0]
    budgets = None
    for depth in range(1, len(levels) + 1):
        path, parents = levels[:depth], levels[:depth - 1]
        nodes = rows.groupBy(*path).agg(F.sum("capacity").alias("capacity"), F.first(f"weight_{depth}").alias("weight"))
        if parents:
            nodes = nodes.join(budgets.withColumnRenamed("budget", "parent_budget"), parents)
        else:
            nodes = nodes.withColumn("parent_budget", F.lit(total).cast("double"))
        budgets = split_budget(nodes, parents, path).select(*path, "budget")
    return rows.select(*levels, "tokens").join(budgets, levels)


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict[tuple[str, ...], float], share: float,
        epochs: int = 1, seed: int = 0, tokens: Column | None = None, key: str = "doc_id",
        epoch_column: str | None = None) -> DataFrame:
    """The documents that meet the target weights, with all their columns.

    ``share`` is the wanted size as a share of the input's tokens (white-space words unless
    ``tokens`` says otherwise). Within a leaf, the documents of an epoch come in an order seeded by
    ``seed`` and the epoch; a document is taken while the tokens before it are under the budget. A
    leaf that needs more than it holds starts over, up to ``epochs`` times: such documents come
    once per epoch, numbered from 0 in ``epoch_column`` if that is given. Missing level values form
    a node named ``(none)``. Rows with equal keys are taken or left together; rows without a key
    are told apart by their other columns. Documents without tokens to a leaf like any other,
    and a leaf without any tokens gives none.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    order = F.xxhash64(F.lit(seed), F.col("full"), F.col("id"), F.col("unkeyed")).alias("place")
    part = F.shiftrightunsigned("place", 64 - (ORDER_PARTS - 1).bit_length())
    path = [F.coalesce(c.cast("string"), F.lit("(none)")) for c in levels.values()]
    light = stored(docs.select(F.col(key).alias("id"), hash_without_key(docs, key).alias("unkeyed"), *[c.alias(n) for c, n in zip(path, names, strict=True)],
                               (word_tokens("text") if tokens is None else tokens).cast("long").alias("n")), "mixing-documents")
    leaves = leaf_budgets(light.groupBy(*names).agg(F.sum("n").alias("tokens")).where("tokens > 0"), names, weights, share, epochs)
    leaves = stored(leaves.select(*names, F.floor(F.col("budget") / F.col("tokens")).alias("full"),
                                  (F.col("budget") % F.col("tokens")).alias("rest")), "mixing-budgets")
    placed = light.join(leaves, names).select(*names, "full", "rest", "id", "n", order)
    totals = placed.groupBy(*names, "rest", part.alias("part")).agg(F.sum("n").alias("n"))
    end = F.coalesce(F.sum("n").over(Window.partitionBy(*names).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The part of the order in which the budget ends, and the tokens before that part.
    last = totals.withColumn("before", end).where("before < rest").groupBy(*names).agg(F.max(F.struct("part", "before")).alias("last"))
    rows = placed.join(last, names).where(part == F.col("last.part"))
    inside = Window.partitionBy(*names).orderBy("place", "id").rowsBetween(Window.unboundedPreceding, -1)
    cut = (rows.withColumn("before", F.col("last.before") + F.coalesce(F.sum("n").over(inside), F.lit(0)))
           .where("before < rest").groupBy(*names).agg(F.max(F.struct("place", "id")).alias("cut")))
    plan = stored(leaves.join(cut, names, "left").select(*names, "full", "cut"), "mixing-cuts")

    own = dict(zip(names, unused(docs, *names), strict=True))
    full, cut_name, epoch = unused(docs, "full", "cut", "epoch")
    rows = docs.withColumns({own[n]: c for n, c in zip(names, path, strict=True)})
    rows = rows.join(plan.select(*[F.col(n).alias(o) for n, o in own.items()], F.col("full").alias(full), F.col("cut").alias(cut_name)), [*own.values()])
    place = F.xxhash64(F.lit(seed), F.col(full), F.col(key), hash_without_key(docs, key))
    # The part goes first, as parts count from 0 while places are signed.
    shift = 64 - (ORDER_PARTS - 1).bit_length()
    mine = F.struct(F.shiftrightunsigned(place, shift), place, F.col(key))
    limit = F.struct(F.shiftrightunsigned(F.col(cut_name)["place"], shift), F.col(cut_name)["place"], F.col(cut_name)["id"])
    times = F.col(full) + F.when(F.col(cut_name).isNotNull() & (mine <= limit), 1).otherwise(0)
    rows = rows.withColumn(epoch, F.explode(F.when(times > 0, F.sequence(F.lit(0), (times - 1).cast("int")))))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != epoch_column]
    return rows.select(*kept, *([F.col(epoch).alias(epoch_column)] if epoch_column else []))

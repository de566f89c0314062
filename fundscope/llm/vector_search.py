"""Approximate nearest neighbours by inner product with an inverted multi-index.

Vectors are cut in half and each half has its own centroids, so that few centroids give many cells:
one for each pair. A query walks the pairs from the best summed product downwards, with a heap, until
the cells it has met hold enough vectors; those are ranked by their exact product. How many are enough
is measured: for a sample of the queries all vectors are ranked, and the walk is made long enough to
meet the wanted share of their true neighbours. The vectors of a
crowded cell and the queries of a popular one are dealt to groups of bounded size, and every group of
the one meets every group of the other in a task of its own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.llm.shared import send_package, stored

# Vectors that the centroids are fitted on, chosen by the hash of their id.
SAMPLE_ROWS = 20_000
MAX_CENTROIDS = 1024
# Vectors per cell that the number of centroids aims at, as each visit of a cell costs about as much as
# ranking some hundred vectors, and the least number of centroids, so that small tables fill several tasks.
CELL_ROWS, LEAST_CENTROIDS = 2000, 5
# Queries whose true neighbours tell how far to walk, chosen by the hash of their id.
SAMPLE_QUERIES = 400
# Vectors and queries that are compared at once.
GROUP_VECTORS, GROUP_QUERIES = 4000, 1000


def usable(vector: str) -> Column:
    """Whether a vector can be compared: no missing or non-finite component, and not all zero."""
    v = F.transform(vector, lambda x: x.cast("double"))
    return F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0), F.lit(False))


def centroids(rows: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means centres of ``rows``, started from rows spread over the sample."""
    centres = rows[np.linspace(0, len(rows) - 1, count).astype(int)].copy()
    for _ in range(rounds):
        nearest = np.argmin((centres ** 2).sum(axis=1) - 2 * rows @ centres.T, axis=1)
        size = np.bincount(nearest, minlength=count)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, rows)
        centres[size > 0] = total[size > 0] / size[size > 0, None]
    return centres


def walk(left: np.ndarray, right: np.ndarray, held: np.ndarray, wanted: int) -> list[int]:
    """Cells in descending order of ``left[i] + right[j]`` until they hold ``wanted`` vectors. Empty
    cells are passed over."""
    a, b = np.argsort(-left), np.argsort(-right)
    heap, cells = [(-left[a[0]] - right[b[0]], 0, 0)], []
    while heap and wanted > 0:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(b) + int(b[j])
        if held[cell]:
            cells.append(cell)
            wanted -= held[cell]
        if j + 1 < len(b):
            heapq.heappush(heap, (-left[a[i]] - right[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-left[a[i + 1]] - right[b[0]], i + 1, 0))
    return cells


def best(asked: np.ndarray, stocked: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions in ``asked`` and in ``stocked``, which is in the order of ids, of each query's ``top``
    other vectors with the largest product, and the products. Ties go to the smaller id."""
    # Summed in the same order for every pair, so that equal vectors score the same.
    score = np.einsum("qd,vd->qv", asked["v"].astype(float), stocked["v"].astype(float))
    score[asked["id"][:, None] == stocked["id"]] = -np.inf
    least = np.partition(score, -top, axis=1)[:, -top, None] if score.shape[1] > top else -np.inf
    q, v = np.nonzero((score >= least) & (score > -np.inf))
    order = np.lexsort((v, -score[q, v], q))
    q, v = q[order], v[order]
    first = np.arange(len(q)) - np.searchsorted(q, q) < top
    return q[first], v[first], score[q[first], v[first]]


def dealt(rows: DataFrame, groups: DataFrame, own: str, other: str) -> DataFrame:
    """``rows`` (cell, record) dealt to the groups of their cell: each row goes to one group of its own
    kind, once for every group of the other kind."""
    mine = F.pmod(F.xxhash64("record"), F.col(own)).alias(f"{own}_group")
    return rows.join(groups, "cell").select("cell", "record", mine, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(f"{other}_group"))


def enough(asking: DataFrame, index: DataFrame, record: np.dtype, books: tuple[np.ndarray, np.ndarray],
           held: np.ndarray, top: int, recall: float) -> int:
    """Number of vectors that a walk has to meet to find the share ``recall`` of the ``top`` nearest ones,
    from a sample of the queries ``asking`` (id, v) that is held against the whole ``index``."""
    some = {r.id: r.v for r in asking.orderBy(F.xxhash64("id")).limit(SAMPLE_QUERIES).collect()}
    queries = np.array([(i, tuple(v)) for i, v in some.items()], record)

    def rank(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            data = np.frombuffer(b"".join(frame["record"]), record)
            order = np.argsort(data["id"])
            q, v, score = best(queries, data[order], top)
            yield pd.DataFrame({"query": q, "id": data["id"][order][v], "cell": frame["cell"].to_numpy()[order][v], "score": score})

    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = index.mapInPandas(rank, "query int, id long, cell long, score double").withColumn("rank", F.row_number().over(by_score))
    cells_of: dict[int, list[int]] = {}
    for r in found.where(F.col("rank") <= top).select("query", "cell").collect():
        cells_of.setdefault(r["query"], []).append(r["cell"])
    half, met = books[0].shape[1], []
    for q, cells in cells_of.items():
        v = queries["v"][q].astype(float)
        order = np.array(walk(books[0] @ v[:half], books[1] @ v[half:], held, int(held.sum())))
        before = dict(zip(order.tolist(), (np.cumsum(held[order]) - held[order]).tolist(), strict=True))
        met += [before[c] + 1 for c in cells]
    return int(np.quantile(met, recall, method="higher")) if met else 0


def nearest(vectors: DataFrame, is_query: Column, top: int = 20, candidates: int = 4000, key: str = "vec_id",
            vector: str = "embedding", recall: float = 0.95) -> DataFrame:
    """``(query_id, rank, key, score)``: for each row of ``vectors`` that ``is_query`` holds for, the
    ``top`` other rows found with the largest inner product; ties go to the smaller key.

    At least ``candidates`` vectors are ranked for each query; with no more vectors than that, the result
    is exact. With more, as many are ranked as it takes to find the share ``recall`` of the true
    neighbours of a sample of the queries: few where vectors lie in clusters, most of them where they
    are spread evenly. Vectors that are missing, zero or hold missing or non-finite components take no part, nor
    do rows without a key or of another length than most.
    """
    spark = vectors.sparkSession
    send_package(spark)
    rows = vectors.where(usable(vector) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.transform(vector, lambda x: x.cast("double")).alias("v"), is_query.alias("asks"))
    sizes = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, rank int, id long, score double"
    if sizes is None:
        return spark.createDataFrame([], result).withColumnRenamed("id", key)
    width, total = sizes
    half = (width + 1) // 2
    rows = rows.where(F.size("v") == width)
    some = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) <= 1_000_000 * SAMPLE_ROWS // max(total, SAMPLE_ROWS)).select("v")
    some = np.unique(np.array([r.v for r in some.collect()]).reshape(-1, width), axis=0)
    some = np.random.default_rng(0).permutation(some)
    if not len(some):
        return spark.createDataFrame([], result).withColumnRenamed("id", key)
    count = int(min(MAX_CENTROIDS, len(some), max(LEAST_CENTROIDS, (total / CELL_ROWS) ** 0.5)))
    books = spark.sparkContext.broadcast((centroids(some[:, :half], count), centroids(some[:, half:], count)))
    single = vectors.schema[vector].dataType.elementType.typeName() == "float"
    record = np.dtype([("id", "<i8"), ("v", "<f4" if single else "<f8", (width,))])

    def records(frame: pd.DataFrame) -> np.ndarray:
        data = np.empty(len(frame), record)
        data["id"], data["v"] = frame["id"], np.stack(frame["v"])
        return data

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                data = records(frame)
                near = [np.argmin((c ** 2).sum(axis=1) - 2 * part @ c.T, axis=1)
                        for c, part in zip(books.value, (data["v"][:, :half], data["v"][:, half:]), strict=True)]
                yield pd.DataFrame({"cell": near[0] * count + near[1], "record": [r.tobytes() for r in data]})

    # Of equal vectors only those with the smallest keys can be among the nearest.
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    index = stored(rows.withColumn("copy", first).where(F.col("copy") <= top + 1).select("id", "v").mapInPandas(place, "cell long, record binary"), "vector-cells")
    held = np.zeros(count * count, np.int64)
    for r in index.groupBy("cell").count().collect():  # no more rows than cells
        held[r["cell"]] = r["count"]
    asking = rows.where("asks").select("id", "v")
    if held.sum() > candidates + top + 1:
        candidates = max(candidates, enough(asking, index, record, books.value, held, top, recall))
    held = spark.sparkContext.broadcast(held)

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                data = records(frame)
                left, right = data["v"][:, :half] @ books.value[0].T, data["v"][:, half:] @ books.value[1].T
                cells = [walk(a, b, held.value, candidates + top + 1) for a, b in zip(left, right, strict=True)]
                yield pd.DataFrame({"cell": np.concatenate(cells), "record": np.repeat(np.array([r.tobytes() for r in data], object), [len(c) for c in cells])})

    def rank(asked: pd.DataFrame, stocked: pd.DataFrame) -> pd.DataFrame:
        q, v = (np.frombuffer(b"".join(x["record"]), record) for x in (asked, stocked))
        v = v[np.argsort(v["id"])]
        of, found, score = best(q, v, top)
        return pd.DataFrame({"query_id": q["id"][of], "id": v["id"][found], "score": score})

    visits = stored(asking.repartition("id").mapInPandas(visit, "cell long, record binary"), "cell-visits")
    sizes = [part.groupBy("cell").agg(F.ceil(F.count("*") / size).alias(name))
             for part, size, name in ((index, GROUP_VECTORS, "vectors"), (visits, GROUP_QUERIES, "queries"))]
    groups, keys = stored(sizes[0].join(sizes[1], "cell"), "cell-groups"), ["cell", "vectors_group", "queries_group"]
    found = dealt(visits, groups, "queries", "vectors").groupBy(*keys).cogroup(
        dealt(index, groups, "vectors", "queries").groupBy(*keys)).applyInPandas(rank, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "query_id", "rank", F.col("id").alias(key), "score")

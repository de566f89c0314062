"""Whitens integer vectors: projects them on the leading axes of their covariance, each scaled to variance 1.

The covariance is summed over the distinct vectors where they lie, and only its rows, one for each
dimension, reach the driver. Its leading eigenvalues are found by slicing the spectrum: the signs in a
factorization LDLᵀ of the covariance minus a shift tell how many eigenvalues lie above the shift, so
bisection isolates each one. Rayleigh quotient iteration then converges on it cubically, and two more
counts just beside the result certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.llm.shared import send_package, stored, unused

# Eigenvalues below this share of the largest are rounding errors: the vectors do not vary that way.
LEAST_SHARE = 1e-11
# Eigenvalues that lie closer than this share of the largest cannot be told apart.
SAME = 1e-13
ALPHA = (1 + 17 ** 0.5) / 8  # the pivot threshold that bounds the growth of entries


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are larger than ``shift``: the positive signs in the
    block diagonal of LDLᵀ, with pivots of one or two rows."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size, first = 1, abs(rest[0, 0])
        below = np.abs(rest[1:, 0])
        if first < ALPHA * below.max(initial=0):
            other = 1 + int(below.argmax())
            row = np.abs(rest[other])
            row[other] = 0
            if first * row.max() < ALPHA * below.max() ** 2:
                size = 1 if abs(rest[other, other]) >= ALPHA * row.max() else 2
                order = np.arange(len(rest))
                order[[size - 1, other]] = other, size - 1
                rest = rest[np.ix_(order, order)]
        pivot, side = rest[:size, :size], rest[size:, :size]
        rest = rest[size:, size:]
        if size == 2:  # such a pivot has one positive and one negative eigenvalue
            above += 1
            rest = rest - side @ np.linalg.solve(pivot, side.T)
        elif pivot[0, 0]:
            above += bool(pivot[0, 0] > 0)
            rest = rest - side @ (side.T / pivot[0, 0])
    return above


def isolate(matrix: np.ndarray, number: int, counts: dict[float, int], width: float) -> tuple[float, float]:
    """Bounds between which the eigenvalue ``number`` (from 1, falling) lies alone, or with others from
    which it differs by no more than ``width``. ``counts`` keeps what earlier calls learned."""
    while True:
        low, high = max(s for s, n in counts.items() if n >= number), min(s for s, n in counts.items() if n < number)
        middle = (low + high) / 2
        if counts[low] - counts[high] == 1 or high - low <= width or middle in (low, high):
            return low, high
        counts[middle] = eigenvalues_above(matrix, middle)


def solved(matrix: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """``right`` divided by the matrix minus ``shift``, which moves by ``least`` if it is an eigenvalue."""
    try:
        return np.linalg.solve(matrix - shift * np.eye(len(matrix)), right)
    except np.linalg.LinAlgError:
        return np.linalg.solve(matrix - (shift + least) * np.eye(len(matrix)), right)


def converge(matrix: np.ndarray, low: float, high: float, found: np.ndarray, least: float) -> tuple[float, np.ndarray] | None:
    """Rayleigh quotient iteration for the eigenvalue between the bounds, orthogonal to the vectors
    ``found``; None if it leaves the bounds."""
    vector, value = np.random.default_rng(len(found)).normal(size=len(matrix)), (low + high) / 2
    for step in range(30):
        vector = solved(matrix, value, vector, least)
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
            vector /= np.linalg.norm(vector)
        moved = vector @ matrix @ vector
        # The first steps only turn the vector; the quotient then tells the value better than the bounds.
        if step >= 2:
            if not low - least <= moved <= high + least:
                return None
            if np.linalg.norm(matrix @ vector - moved * vector) <= least:
                return moved, vector
            value = moved
    return value, vector


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as
    rows; fewer if the matrix has no more that differ from 0."""
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0))
    values, vectors = [], np.empty((0, len(matrix)))
    if bound == 0:
        return np.array(values), vectors
    width, least = SAME * bound, 1e-15 * bound * len(matrix) ** 0.5
    counts = {-bound: len(matrix), 2 * bound: 0}
    while len(values) < min(count, len(matrix)):
        number = len(values) + 1
        low, high = isolate(matrix, number, counts, width)
        result = converge(matrix, low, high, vectors, least)
        while result is None:  # narrower bounds start it nearer
            middle = (low + high) / 2
            counts[middle] = eigenvalues_above(matrix, middle)
            low, high = (middle, high) if counts[middle] >= number else (low, middle)
            result = converge(matrix, low, high, vectors, max(least, high - low) if high - low <= width else least)
        value, vector = result
        if value <= LEAST_SHARE * (values[0] if values else bound):
            break
        if not eigenvalues_above(matrix, value + 2 * width) < number <= eigenvalues_above(matrix, value - 2 * width):
            raise ArithmeticError(f"eigenvalue {number} did not converge")
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def summed(rows: DataFrame, values: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``values(block)``, a matrix, over blocks of the vectors in the column ``x``. Each task
    adds up its own blocks and passes on one row for each row of the matrix."""
    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for frame in frames:
            if len(frame):
                part = values(np.stack(frame["x"]))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"i": range(len(total)), "v": list(total)})

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": frame["i"][:1], "v": [np.sum(np.stack(frame["v"]), axis=0)]})

    schema = f"i int, v array<{kind}>"
    return np.array([r["v"] for r in sorted(rows.mapInPandas(add, schema).groupBy("i").applyInPandas(join, schema).collect())])


def steps_of(vector: str | Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """The components of a vector as whole steps of ``1 / scale``, counted from ``offset`` steps below 0;
    null if the vector is missing or holds a missing or non-finite component."""
    exact = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(exact, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(exact, lambda c: F.floor(c * scale) + offset))


def whiten(vectors: DataFrame, components: int = 16, vector: str = "x") -> DataFrame:
    """``vectors`` with one row for each of the leading ``components`` of an array column of integers.

    The axes are fitted on every distinct vector once, however often it is repeated. The added columns
    (they replace columns of those names) are ``component`` from 1, ``n`` distinct vectors, ``deviation``
    (the exact squared distance from the mean, times n squared), ``whitened`` (the place along the
    component in standard deviations), ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the whitened distinct vectors is from the identity).

    Rows whose vector is null, empty, or of another length than most distinct ones are dropped. Vectors
    that vary in fewer than ``components`` directions have fewer rows; if all are equal, there are none.
    """
    spark = vectors.sparkSession
    send_package(spark)
    added = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    kept = [F.col(f"`{c}`") for c in vectors.columns if c not in added]
    result = "deviation decimal(38,0), whitened array<double>"
    fit = stored(vectors.where(F.size(vector) > 0).select(F.col(vector).cast("array<long>").alias("x")).distinct(), "distinct-vectors")
    size = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    width, n = size or (0, 0)
    fit = fit.where(F.size("x") == width)
    total = summed(fit, lambda x: x.sum(axis=0, keepdims=True), "long")[0] if n else np.zeros(0, np.int64)
    # Whole steps are subtracted first, so that the centred values keep all their digits.
    whole, part = total // max(n, 1), (total % max(n, 1)) / max(n, 1)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - part

    def spread(x: np.ndarray) -> np.ndarray:
        return centred(x).T @ centred(x)

    covariance = summed(fit, spread, "double") / n if n else np.zeros((0, 0))
    values, axes = leading_components(covariance, components)
    project = axes.T / np.sqrt(values)

    def spread_after(x: np.ndarray) -> np.ndarray:
        w = centred(x) @ project
        return w.T @ w

    error = float(np.abs(summed(fit, spread_after, "double") / n - np.eye(len(values))).max()) if len(values) else 0.0

    @F.pandas_udf(result)
    def place(rows: pd.Series) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame({"deviation": [], "whitened": []})
        x = np.stack(rows)
        away = n * (x - whole) - total % n
        if np.abs(away).max().astype(float) ** 2 * width >= 2 ** 63:
            away = away.astype(object)
        return pd.DataFrame({"deviation": [Decimal(int(d)) for d in (away ** 2).sum(axis=1)], "whitened": list(centred(x) @ project)})

    own, = unused(vectors, "placed")
    explained = F.array(*[F.lit(float(v)) for v in values / np.trace(covariance)]) if len(values) else F.array().cast("array<double>")
    placed = vectors.where(F.size(vector) == F.lit(width if len(values) else -2)).select(*kept, place(F.col(vector).cast("array<long>")).alias(own))
    return placed.select(*kept, F.col(own)["deviation"].alias("deviation"), F.posexplode(F.col(own)["whitened"]).alias("component", "whitened")).select(
        *kept, (F.col("component") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("component")).alias("explained"), F.lit(error).alias("identity_error"))

"""Statistics for feature choice: scaling, chi-squared scores, rank AUC and correlation tests.

Everything works on long-form features ``(id, feature, value)`` (or ``column_name``) so one
aggregation keyed by feature handles any number of features. Per-feature statistics are tables
with one row per feature, small enough to broadcast (their size is the feature count).
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscope.operators.ordered import running_totals


def minmax_scale(long_values: DataFrame, key: str = "column_name", value: str = "value") -> DataFrame:
    """``scaled = (x - min) / (max - min)`` per feature; 0 when max = min; null stays null."""
    bounds = long_values.groupBy(key).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    x = F.col(value).cast("double")
    scaled = F.when(x.isNull(), F.lit(None).cast("double")).when(
        F.col("_hi") == F.col("_lo"), F.lit(0.0)).otherwise((x - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    return long_values.join(F.broadcast(bounds), key).select("id", key, scaled.alias("scaled"))


def standard_scale(long_values: DataFrame, key: str = "column_name", value: str = "value") -> DataFrame:
    """``z = (x - mean) / std`` per feature with population std, nulls read as 0; 0 when std = 0."""
    x = F.coalesce(F.col(value).cast("double"), F.lit(0.0))
    filled = long_values.select("id", key, x.alias("_x"))
    moments = filled.groupBy(key).agg(F.avg("_x").alias("_mu"), F.stddev_pop("_x").alias("_sd"))
    z = F.when((F.col("_sd") == 0) | F.col("_sd").isNull(), F.lit(0.0)).otherwise(
        (F.col("_x") - F.col("_mu")) / F.col("_sd"))
    return filled.join(F.broadcast(moments), key).select("id", key, z.alias("z"))


def chi2_scores(features: DataFrame, labels: DataFrame, k: int = 1000) -> DataFrame:
    """Chi-squared score of non-negative features against a binary label, and the best ``k``.

    ``features``: ``(id, feature, value)`` (absent means 0), which are joined to their labels unless they have
    a column ``label``; ``labels``: ``(id, label)`` one row per id. observed = per-class feature sum;
    expected = class share x feature total; chi2 sums (observed - expected)^2 / expected over both classes,
    a term with expected 0 counting 0.
    Returns ``(feature, chi2, rank)`` for the top ``k`` (ties by feature name).
    """
    counts = labels.agg(F.struct(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("n1"))).scalar()
    joined = features if "label" in features.columns else features.join(labels, "id")
    sums = joined.groupBy("feature").agg(
        F.sum(F.when(F.col("label") == 1, F.col("value")).otherwise(F.lit(0.0))).alias("_s1"),
        F.sum(F.when(F.col("label") == 0, F.col("value")).otherwise(F.lit(0.0))).alias("_s0"))
    staged = sums.select("*", counts.alias("_c"))
    total = F.col("_s0") + F.col("_s1")
    p1 = F.col("_c.n1") / F.col("_c.n")
    p0 = (F.col("_c.n") - F.col("_c.n1")) / F.col("_c.n")

    def term(obs, share):
        expected = share * total
        return F.when(expected > 0, (obs - expected) * (obs - expected) / expected).otherwise(F.lit(0.0))

    scored = staged.select("feature", (term(F.col("_s0"), p0) + term(F.col("_s1"), p1)).alias("chi2"))
    # Scores equal in exact arithmetic can differ in the last bits with summation order; ranking on
    # the score rounded to 9 decimals lets such ties fall to the feature name, as intended.
    key = F.round("chi2", 9)
    best = scored.orderBy(key.desc(), F.asc("feature")).limit(k)
    w = Window.orderBy(F.round("chi2", 9).desc(), F.asc("feature"))
    return best.select("feature", "chi2", F.row_number().over(w).cast("int").alias("rank"))


def rank_auc(scores: DataFrame, key: str = "feature") -> DataFrame:
    """Rank-based ROC AUC per ``key`` from ``(key, score, label)`` rows (null scores excluded).

    AUC = (sum of positive ranks - P(P+1)/2) / (P N) with tied scores sharing their average rank;
    null when a class is empty. Rows are first collapsed to one row per distinct score, and the
    "rows below this score" counts come from distributed running totals, so a feature with
    millions of distinct scores never lands in one task.
    """
    valid = scores.where(F.col("score").isNotNull())
    per_score = valid.groupBy(key, "score").agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.count(F.lit(1)).alias("cnt"))
    ranked = running_totals(per_score, [key], ["score"], ["cnt"], prefix="below_")
    avg_rank = F.col("below_cnt") + (F.col("cnt") + F.lit(1)) / F.lit(2.0)
    agg = ranked.groupBy(key).agg(
        F.sum(F.col("pos") * avg_rank).alias("_rsum"),
        F.sum("pos").alias("_p"),
        F.sum("cnt").alias("n"))
    p = F.col("_p").cast("double")
    neg = (F.col("n") - F.col("_p")).cast("double")
    auc = F.when((p == 0) | (neg == 0), F.lit(None).cast("double")).otherwise(
        (F.col("_rsum") - p * (p + 1) / 2) / (p * neg))
    return agg.select(key, F.col("n").cast("long").alias("n"), auc.alias("auc"))


def beta_fraction(a, b, x, depth: int = 1000):
    """The continued fraction 1/(1 + d1/(1 + d2/(1 + ...))) of the incomplete beta function (DLMF
    8.17.22), evaluated from its ``depth``-th term upwards."""
    value = np.ones_like(x)
    for k in range(depth, 0, -1):
        m = k // 2
        top = -(a + m) * (a + b + m) if k % 2 else m * (b - m)
        value = 1 + top * x / ((a + k - 1) * (a + k)) / value
    return 1 / value


def regularized_beta(a, b, x):
    """I_x(a, b) for arrays (a, b > 0; 0 <= x <= 1)."""
    a, b, x = np.broadcast_arrays(np.asarray(a, float), np.asarray(b, float), np.asarray(x, float))
    out = np.full(x.shape, np.nan)
    lgam = np.vectorize(math.lgamma)
    ok = (x >= 0) & (x <= 1)
    with np.errstate(all="ignore"):
        lbt = lgam(a + b) - lgam(a) - lgam(b) + a * np.log(np.where(x > 0, x, 1)) + b * np.log(np.where(x < 1, 1 - x, 1))
        bt = np.exp(lbt)
        direct = (x < (a + 1) / (a + b + 2))
        cf_direct = beta_fraction(a, b, x)
        cf_swap = beta_fraction(b, a, 1 - x)
        val = np.where(direct, bt * cf_direct / a, 1 - bt * cf_swap / b)
    val = np.where(x == 0, 0.0, np.where(x == 1, 1.0, val))
    out[ok] = val[ok]
    return out


def pearson_p_value(r: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Two-sided p-value of a Pearson correlation r on n pairs (Student t with n-2 dof)."""
    r = np.asarray(r, float)
    n = np.asarray(n, float)
    df = n - 2
    with np.errstate(all="ignore"):
        r2 = np.clip(r * r, 0, 1)
        x = np.where(r2 >= 1, 0.0, df / (df + df * r2 / np.where(r2 < 1, 1 - r2, 1)))
        p = regularized_beta(df / 2, 0.5, x)
    p = np.where(np.isnan(r) | (df <= 0), np.nan, p)
    return p


@F.pandas_udf(T.DoubleType())
def p_value_udf(r: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series(pearson_p_value(r.to_numpy(dtype=float, na_value=np.nan), n.to_numpy(dtype=float, na_value=np.nan)))


# Ship the p-value helpers to Python workers by value, so executors need only PySpark installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def correlation_from_centred(n, var_x, var_y, cov_xy):
    """Pearson r from population variances and covariance as a Column (null when either side is
    constant or n < 2)."""
    return F.when((n >= 2) & (var_x > 0) & (var_y > 0), cov_xy / F.sqrt(var_x * var_y))

"""Operators on small rows built here, checked against brute-force Python versions."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from fundscope.operators import encoders as enc
from fundscope.operators import rates, rollups, stats
from fundscope.operators import textfeatures as tf
from fundscope.operators.history import prior_approvals
from fundscope.operators.ordered import dense_codes, running_totals

RES_SCHEMA = "id string, description string, quantity int, price double"
# Lines with a missing price, a missing description, zero quantity, repeated prices and an exact
# half at the rounding digit (made-up rows).
RES_ROWS = [
    ("a", "pen", 2, 1.10), ("a", "pen", 2, 1.10), ("a", None, 1, None), ("a", "book", 0, 3.30),
    ("b", "desk", 0, 0.0), ("c", "x", 160, 387206.53), ("c", "y", 0, 0.01),
]


def test_resource_rollup_against_python(spark):
    df = spark.createDataFrame(RES_ROWS, RES_SCHEMA).repartition(3)
    got = {r.id: r for r in rollups.resource_rollup(df).collect()}
    groups = defaultdict(list)
    for row in RES_ROWS:
        groups[row[0]].append(row)
    for key, lines in groups.items():
        prices = [p for _, _, _, p in lines if p is not None]
        qs = [q for _, _, q, _ in lines]
        cents = sum(round(p * 100) for p in prices)
        r = got[key]
        assert r.price_count == len(prices)
        assert r.price_sum == cents / 100
        assert r.price_unique == len(set(prices)) + (1 if len(prices) < len(lines) else 0)
        assert r.quantity_sum == sum(qs)
        assert r.mean_price == ((cents / 100) / sum(qs) if sum(qs) else None)
        descs = sorted("nan" if d is None else d for _, d, _, _ in lines)
        assert r.description_ttl == ", ".join(descs)


def test_wide_rollup_buckets_and_spreads(spark):
    df = spark.createDataFrame(RES_ROWS, RES_SCHEMA)
    got = {r.id: r for r in rollups.resource_rollup_wide(df).collect()}
    assert got["a"].items == 3 and got["a"].quantity == 5
    assert got["a"].price_all == 4.4 and got["a"].price_category == 1
    assert got["b"].avg_price is None and got["b"].price_category == 1
    assert got["c"].price_category == 6 and got["c"].spread_quantity == 160


def test_running_totals_with_a_hot_group(spark):
    random.seed(3)
    rows = [("hot", i, random.randint(0, 5)) for i in range(3000)] + [(None, i, 1) for i in range(40)] + \
        [(f"g{i % 7}", i, 2) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, t long, v long")
    got = {(r.g, r.t): r.cum_v for r in running_totals(df, ["g"], ["t"], ["v"], num_partitions=6).collect()}
    acc = defaultdict(int)
    for g, t, v in sorted(rows, key=lambda r: (r[0] or "", r[1])):
        assert got[(g, t)] == acc[g]
        acc[g] += v


def test_dense_codes_follow_code_point_order(spark):
    vals = ["b", "a", "É", "Z", "", "a", "ü", "zz"]
    df = spark.createDataFrame([("c", v) for v in vals], "k string, v string")
    got = {r.v: r.code for r in dense_codes(df, ["k"], "v").collect()}
    assert got == {v: i for i, v in enumerate(sorted(set(vals)))}


def test_rates_benchmark_and_ties(spark):
    rows = [(f"p{i}", "CA" if i % 3 else "NY", i % 2) for i in range(30)] + [("q", None, 1)]
    df = spark.createDataFrame(rows, "id string, school_state string, project_is_approved int")
    out = {r.school_state: r for r in rates.with_benchmark(rates.approval_rates(df, "school_state")).collect()}
    assert set(out) == {"CA", "NY", None}
    mean = sum(r.prop_approved for r in out.values()) / 3
    assert all(math.isclose(r.avg_approved, mean) for r in out.values())
    assert all(r.above == (r.prop_approved > mean) for r in out.values())
    counts = spark.createDataFrame([(f"t{i}",) for i in range(12)] + [("t0",), ("t1",), ("t2",)], "teacher_id string")
    top = rates.top_counts_with_ties(counts, "teacher_id", 2).collect()
    assert sorted(r.teacher_id for r in top) == ["t0", "t1", "t2"]


def _brute_auc(scores, labels):
    pos = [s for s, l in zip(scores, labels) if l == 1]
    neg = [s for s, l in zip(scores, labels) if l == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_rank_auc_against_pairs(spark):
    random.seed(5)
    rows = [("f", float(random.randint(0, 6)), random.randint(0, 1)) for _ in range(120)]
    rows += [("const", 1.0, i % 2) for i in range(10)] + [("one_class", float(i), 1) for i in range(5)]
    rows += [("f", None, 1)]
    got = {r.feature: r.auc for r in stats.rank_auc(
        spark.createDataFrame(rows, "feature string, score double, label int")).collect()}
    f_rows = [(s, l) for k, s, l in rows if k == "f" and s is not None]
    assert math.isclose(got["f"], _brute_auc([s for s, _ in f_rows], [l for _, l in f_rows]))
    assert got["const"] == 0.5 and got["one_class"] is None


def test_chi2_against_python(spark):
    feats = [("a", "f1", 1.0), ("b", "f1", 2.0), ("c", "f2", 3.0), ("a", "f2", 0.5), ("d", "f3", 1.0)]
    labels = [("a", 1), ("b", 0), ("c", 1), ("d", 1)]
    got = {r.feature: r.chi2 for r in stats.chi2_scores(
        spark.createDataFrame(feats, "id string, feature string, value double"),
        spark.createDataFrame(labels, "id string, label int"), 10).collect()}
    lab = dict(labels)
    n, n1 = len(labels), sum(lab.values())
    for f in ("f1", "f2", "f3"):
        s1 = sum(v for i, g, v in feats if g == f and lab[i] == 1)
        s0 = sum(v for i, g, v in feats if g == f and lab[i] == 0)
        tot = s0 + s1
        exp = sum((o - e) ** 2 / e if e > 0 else 0.0 for o, e in ((s0, (n - n1) / n * tot), (s1, n1 / n * tot)))
        assert math.isclose(got[f], exp)


def test_tfidf_norms_and_universal_terms(spark):
    docs = spark.createDataFrame([("1", "t", "the cat the"), ("2", "t", "the dog"), ("3", "t", ""),
                                  ("4", "t", "a b")], "id string, text_column string, text string")
    out = tf.tfidf(docs, {"t": 2}).collect()
    terms = {r.term for r in out}
    assert terms == {"the", "cat"}
    norms = defaultdict(float)
    for r in out:
        norms[r.id] += r.weight ** 2
    assert all(math.isclose(v, 1.0) for v in norms.values())
    idf_the = math.log((1 + 4) / (1 + 2)) + 1
    idf_cat = math.log((1 + 4) / (1 + 1)) + 1
    w = {(r.id, r.term): r.weight for r in out}
    norm1 = math.hypot(2 * idf_the, idf_cat)
    assert math.isclose(w[("1", "the")], 2 * idf_the / norm1)


def test_frequency_shares_and_codes(spark):
    df = spark.createDataFrame([("1", "x"), ("2", "x"), ("3", "y"), ("4", None)], "id string, c string")
    long = enc.unpivot(df, {"c": F.col("c")})
    shares = {r.id: r.share for r in enc.frequency_shares(long).collect()}
    assert shares == {"1": 2 / 3, "2": 2 / 3, "3": 1 / 3, "4": 0.0}
    codes = {r.id: r.code for r in enc.label_codes(enc.unpivot(df, {"c": F.coalesce("c", F.lit("nan"))})).collect()}
    assert codes == {"1": 1, "2": 1, "3": 2, "4": 0}


def test_prior_approvals_against_python(spark):
    random.seed(9)
    base = [(f"p{i}", "hot" if i % 3 else f"t{i % 5}", i // 4, random.randint(0, 1)) for i in range(400)]
    import datetime as dt
    rows = [(i, t, dt.datetime(2021, 5, 1) + dt.timedelta(hours=h), a) for i, t, h, a in base]
    df = spark.createDataFrame(rows, "id string, teacher_id string, project_submitted_datetime timestamp_ntz, project_is_approved int")
    got = {r.id: (r.prior_applications, r.prior_approved) for r in prior_approvals(df).collect()}
    for i, t, ts, _ in rows:
        earlier = [a for _, t2, ts2, a in rows if t2 == t and ts2 < ts]
        assert got[i] == (len(earlier), sum(earlier))


def test_pattern_counts_are_non_overlapping(spark):
    texts = spark.createDataFrame([("1", "Art... and ART!! \\r\\n \"q\" etc etc", None)], "id string, a string, b string")
    out = {(r.text_column, r.pattern): r["count"] for r in tf.pattern_counts(texts, ["a", "b"]).collect()}
    assert len(out) == 2 * len(tf.KEY_PATTERNS)
    assert out[("a", "art")] == 2 and out[("a", r"\.\.\.")] == 1 and out[("a", r"\.")] == 3
    assert out[("a", "!")] == 2 and out[("a", r"\\r")] == 1 and out[("a", r"\"")] == 2 and out[("a", "etc")] == 2
    assert all(v == 0 for (c, _), v in out.items() if c == "b")
    mixed = {(r.text_column, r.pattern): r["count"] for r in tf.pattern_counts(texts, ["a", "b"], ["a[rt]+", "etc", "q|n"]).collect()}
    assert [mixed["a", p] for p in ("a[rt]+", "etc", "q|n")] == [2, 2, 3]


def test_p_values_match_student_t():
    r = 2.228139 / math.sqrt(2.228139 ** 2 + 10)
    p = stats.pearson_p_value(np.array([r, 0.0, np.nan]), np.array([12, 30, 30]))
    assert abs(p[0] - 0.05) < 1e-6 and abs(p[1] - 1.0) < 1e-9 and np.isnan(p[2])

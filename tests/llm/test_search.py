"""URL lists at fetch time and nearest vectors against plain Python."""

import random
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from fundscope.llm.url_lists import lists_at_fetch
from fundscope.llm.vector_search import nearest


def day(n):
    return datetime(2024, 1, 1) + timedelta(days=n)


def test_lists_at_fetch_time(spark):
    changes = spark.createDataFrame([
        ("ads", "Shop.example", day(10), True), ("ads", "shop.example", day(20), False), ("ads", "shop.example", day(30), True),
        ("spam", "example", day(15), True), ("spam", "example", day(15), False), ("spam", "example", day(18), False), ("ads", None, day(1), True),
        ("ads", "x.shop.example", None, True)], "list string, host string, changed_at timestamp, listed boolean")
    visits = [("http://shop.example/a", 9), ("https://u@WWW.shop.example:80/", 10), ("http://shop.example", 19), ("http://shop.example", 20), ("http://shop.example.", 99),
              ("http://other.example/shop.example", 16), ("http://notshop.example", 12), ("no url", 12), (None, 12), ("http://shop.example/a", None), ("http://shop.example/a", 9)]
    captures = spark.createDataFrame([(i, u, None if d is None else day(d), "kept") for i, (u, d) in enumerate(visits)], "page_id long, url string, fetched_at timestamp, at string")
    found = lists_at_fetch(captures, changes)
    assert found.columns == [*captures.columns, "listed_in"]
    got = {r.page_id: (r.listed_in, r["at"]) for r in found.collect()}
    assert got == {i: (x, "kept") for i, x in enumerate([[], ["ads"], ["ads"], [], ["ads"], ["spam"], [], [], [], [], []])}
    assert lists_at_fetch(captures, changes.limit(0)).where("size(listed_in) > 0").count() == 0
    assert lists_at_fetch(captures.limit(0), changes).count() == 0


def test_lists_equal_a_plain_search(spark):
    dice = random.Random(1)
    hosts = ["b.example", "a.b.example", "c.a.b.example", "example", "ab.example", "d.test"]
    changes = [(dice.choice(["ads", "spam"]), dice.choice(hosts), day(dice.randint(0, 40)), dice.random() < 0.6) for _ in range(150)]
    visits = [(i, dice.choice(hosts), day(dice.randint(-2, 42))) for i in range(600)]
    expected = {}
    for i, host, at in visits:
        expected[i] = []
        for name in ("ads", "spam"):
            for entry in hosts:
                past = [(when, listed) for n, h, when, listed in changes if (n, h) == (name, entry) and when <= at]
                # The last change counts; of changes at the same time, the one that lists the host.
                if past and max(past)[1] and (host == entry or host.endswith("." + entry)):
                    expected[i].append(name)
        expected[i] = sorted(set(expected[i]))
    captures = spark.createDataFrame([(i, f"https://{h}/page", at) for i, h, at in visits], "page_id long, url string, fetched_at timestamp")
    found = lists_at_fetch(captures, spark.createDataFrame(changes, "list string, host string, changed_at timestamp, listed boolean"))
    assert {r.page_id: r.listed_in for r in found.collect()} == expected


def brute_force(rows, queries, top):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], float)
    found = {}
    for q in queries:
        score = vectors @ vectors[ids.tolist().index(q)]
        order = np.lexsort((ids, -score.round(12)))
        found[q] = [int(ids[i]) for i in order if ids[i] != q][:top]
    return found


def ranked(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
    return found


def test_few_vectors_give_the_exact_result(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(size=5).tolist()) for i in range(300)] + [(1000 + i, [1.0, 0.0, 0.0, 0.0, 1.0]) for i in range(100)]
    odd = [(501, None), (502, [0.0] * 5), (503, [1.0, None, 0.0, 0.0, 0.0]), (504, [float("nan")] * 5), (505, [float("inf"), 1.0, 1.0, 1.0, 1.0]), (506, [1.0, 2.0]), (None, [1.0] * 5)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("cell", F.lit("own"))
    exact = [(r.vec_id, r.embedding) for r in vectors.limit(400).collect()]
    found = ranked(nearest(vectors, F.col("vec_id") % 20 == 0, top=7))
    assert found == brute_force(exact, [i for i, _ in exact if i % 20 == 0], 7)
    assert nearest(vectors.limit(0), F.col("vec_id") > 0).count() == 0
    assert nearest(vectors.where("vec_id = 3"), F.col("vec_id") > 0).count() == 0


def test_recall(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16))
    data = centres[rng.integers(0, 20, 6000)] + rng.normal(size=(6000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate((data / np.linalg.norm(data, axis=1, keepdims=True)).astype(np.float32))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found, exact = ranked(nearest(vectors, F.col("vec_id") % 100 == 0, top=10, candidates=1500)), brute_force(rows, range(0, 6000, 100), 10)
    assert np.mean([len({*found[q]} & {*exact[q]}) / 10 for q in exact]) > 0.9


def test_recall_of_evenly_spread_vectors(spark):
    data = np.random.default_rng(2).normal(size=(6000, 32))
    rows = [(i, v.tolist()) for i, v in enumerate((data / np.linalg.norm(data, axis=1, keepdims=True)).astype(np.float32))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found, exact = ranked(nearest(vectors, F.col("vec_id") % 50 == 0, top=10, candidates=500)), brute_force(rows, range(0, 6000, 50), 10)
    assert np.mean([len({*found[q]} & {*exact[q]}) / 10 for q in exact]) > 0.9

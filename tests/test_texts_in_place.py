"""Texts are cleaned and their terms counted where they lie: no token is shuffled, and the results are those of plain Python."""

import math
import re
from collections import Counter

import pytest

from fundscope.operators import textfeatures as tf
from fundscope.operators.stats import chi2_scores

TEXTS = ["The cats and 12 dogs , the cat", "", None, "cats the the ٣ x_1 Dogs", "one dog one dog"]


@pytest.fixture
def docs(spark):
    rows = [(f"{c}{i}", c, text) for c in ("a", "b") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "id string, text_column string, text string").repartition(3)


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.mark.parametrize("limit", [1 << 20, 0])
def test_cleaning_is_the_same_in_place_and_by_joins(spark, docs, limit):
    stops = spark.createDataFrame([("the",), ("and",)], "word string")
    lexicon = spark.createDataFrame([("cats", "cat"), ("dogs", "dog"), ("one", None)], "token string, lemma string")
    cleaned = tf.clean_tokens(docs, stops, lexicon, max_broadcast_bytes=limit)
    assert {r.id: r.clean_text for r in cleaned.where("text_column = 'a'").collect()} == {
        "a0": "cat dog cat", "a1": "", "a2": "", "a3": "cat x_1 dog", "a4": "one dog one dog"}
    assert limit == 0 or shuffles(cleaned) == 0


def test_weights_of_terms_need_no_shuffle(docs):
    weights = tf.tfidf(docs, {"a": 3, "b": 100})
    assert shuffles(weights) == 0
    counts = [Counter(re.findall(r"\w{2,}", (t or "").lower())) for t in TEXTS]
    total, df = sum(counts, Counter()), Counter(t for c in counts for t in c)
    expected = {}
    for column, size in (("a", 3), ("b", 100)):
        known = sorted(total, key=lambda t: (-total[t], t))[:size]
        for i, c in enumerate(counts):
            w = {t: c[t] * (math.log((1 + len(TEXTS)) / (1 + df[t])) + 1) for t in known if t in c}
            expected |= {(f"{column}{i}", t): x / math.hypot(*w.values()) for t, x in w.items()}
    assert {(r.id, r.term): r.weight for r in weights.collect()} == pytest.approx(expected)


def test_ngrams_need_no_shuffle_and_stay_within_a_text(docs):
    bag = tf.ngram_bag(docs.withColumnRenamed("text", "stem_text"), {"a": 4, "b": 100})
    assert shuffles(bag) == 0
    grams = []
    for text in TEXTS:
        words = re.findall(r"\w{2,}", (text or "").lower())
        grams.append({*words, *map(" ".join, zip(words, words[1:], strict=False))})
    df = Counter(g for found in grams for g in found)
    expected = {(f"{column}{i}", g) for column, size in (("a", 4), ("b", 100)) for i, found in enumerate(grams)
                for g in found if g in sorted(df, key=lambda g: (-df[g], g))[:size]}
    rows = [(r.id, r.ngram) for r in bag.collect()]
    assert set(rows) == expected and len(rows) == len(expected)


def test_scores_of_labelled_features_need_no_join(spark):
    labels = spark.createDataFrame([("p", 1), ("q", 0), ("r", 1)], "id string, label int")
    features = spark.createDataFrame([("p", "f", 0.5), ("q", "f", 1.0), ("r", "g", 2.0)], "id string, feature string, value double")
    joined = features.join(labels, "id").localCheckpoint()
    found = chi2_scores(joined, labels, 5)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.collect() == chi2_scores(features, labels, 5).collect()

"""Boosted trees over sparse vectors against Spark's own, which go over all features of every row."""

import numpy as np
from pyspark.ml.linalg import Vectors
from fundscope.plans import modeling as md


def test_wide_vectors_are_trained_by_their_entries(spark, monkeypatch):
    rows = spark.createDataFrame([(i, i % 2, float(i % 4 > 1), Vectors.sparse(3000, {i % 4: 1.0})) for i in range(80)],
                                 ["id", "fold", "label", "features"])

    def refuse(*args):
        raise AssertionError("went over all features")

    monkeypatch.setattr(md.GBTClassifier, "fit", refuse)
    models = md.fit_folds(rows, [0, 1], {"maxIter": 2, "maxDepth": 2})
    assert [(fold, len(m.trees), m.numFeatures) for fold, m in models.items()] == [(0, 2, 3000), (1, 2, 3000)]

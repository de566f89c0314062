"""Stopping rounds from one fitted model against a loop that fits every number of rounds."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from fundscope.operators.stats import rank_auc
from fundscope.plans import modeling as md


def test_early_stopping(spark, tmp_path):
    noise = [F.rand(seed=i).alias(f"x{i}") for i in range(4)]
    rows = spark.range(600).select("id", *noise, F.rand(seed=9).alias("luck")).withColumn(
        "label", (F.col("x0") + 0.3 * F.col("x1") + F.col("luck") > 1.2).cast("double"))
    rows = VectorAssembler(inputCols=["x0", "x1", "x2", "x3"], outputCol="features").transform(rows).select("id", "label", "features").cache()
    train, held = rows.where("id % 3 > 0"), rows.where("id % 3 = 0")
    settings = {"maxDepth": 3, "stepSize": 0.4}
    model = md.gbt(settings, maxIter=8).fit(train)

    def auc(fitted):
        scored = fitted.transform(held).select(F.lit("m").alias("feature"), vector_to_array("rawPrediction")[1].alias("score"), "label")
        return rank_auc(scored).first()["auc"]

    expected = [auc(md.gbt(settings, maxIter=n).fit(train)) for n in range(1, 9)]
    found = md.auc_by_round(model, held)
    assert all(abs(a - b) < 1e-9 for a, b in zip(found, expected, strict=True))
    best = md.stopping_round(expected, 2)
    stopped = md.fit_until_stopped(train, held, {**settings, "maxIter": 8}, patience=2)
    assert len(stopped.trees) == best < 8 and abs(auc(stopped) - expected[best - 1]) < 1e-9
    stopped.save(str(tmp_path / "model"))
    assert abs(auc(type(stopped).load(str(tmp_path / "model"))) - expected[best - 1]) < 1e-9
    assert len(md.fit_until_stopped(train, held, {**settings, "maxIter": 3}, patience=3).trees) == 3


def test_stopping_round():
    assert md.stopping_round([0.5, 0.6, 0.55, 0.6, 0.7], 2) == 2
    assert md.stopping_round([0.5, 0.6, 0.55, 0.6, 0.7], 3) == 5
    assert md.stopping_round([None, 0.4, 0.3], 9) == 2

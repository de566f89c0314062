"""Rows and files that come in many small parts are trained on, and streamed, in few larger ones."""

import datetime
import os

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from fundscope.plans import modeling as md
from fundscope.sources import tables
from fundscope.streaming import jobs as streams


def test_models_are_trained_on_few_parts(spark, monkeypatch):
    rows = spark.range(400).select(F.col("id").cast("string").alias("id"), (F.col("id") % 2).cast("int").alias("label"),
                                   array_to_vector(F.array((F.col("id") % 2 + F.col("id") % 3).cast("double"))).alias("features"))
    folds = rows.select("id", (F.col("id").cast("long") % 5 % 2).cast("int").alias("fold"))
    parts, gbt = [], md.gbt

    class Counting:
        def __init__(self, *args):
            self.classifier = gbt(*args, maxIter=2)

        def fit(self, data):
            parts.append((data.rdd.getNumPartitions(), data.count()))
            return self.classifier.fit(data)

    monkeypatch.setattr(md, "gbt", Counting)
    scores, probs = md.cross_validate_and_refit(rows.repartition(64), folds.repartition(64), score_rows=rows)
    assert [k for k, _ in scores] == [0, 1] and all(auc > 0.7 for _, auc in scores)
    assert probs.count() == 400
    assert sorted(n for _, n in parts) == [160, 240, 400]
    assert max(p for p, _ in parts) <= 2 * spark.sparkContext.defaultParallelism


def test_small_files_are_streamed_together(spark, tmp_path):
    start = datetime.datetime(2016, 5, 1)
    for name, n in (("train_applications", 12), ("test_applications", 6)):
        # Made-up applications, two a day, of which only the id and the time are filled.
        rows = [{"id": f"{name}{i}", "project_submitted_datetime": start + datetime.timedelta(hours=12 * i)} for i in range(n)]
        spark.createDataFrame(rows, tables.SCHEMAS[name]).repartition(n).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = streams.daily_application_counts(spark, str(tmp_path), str(tmp_path / "state")).collect()
    assert sorted((r.day.day, r.n_applications, r.n_labelled) for r in found) == [
        (1, 4, 2), (2, 4, 2), (3, 4, 2), (4, 2, 2), (5, 2, 2), (6, 2, 2)]
    assert len([d for d in os.listdir(tmp_path / "state" / "changes") if d.startswith("batch=")]) <= 2

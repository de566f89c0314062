"""Repeated applications taken out where they lie."""

import pytest
from pyspark.sql import functions as F

from fundscope.sources import tables


@pytest.mark.parametrize("limit", [500_000, 0])
def test_first_copies(spark, small_dir, monkeypatch, limit):
    monkeypatch.setattr(tables, "BROADCAST_PLACES", limit)
    train = tables.train_applications(spark, small_dir).select("id", "project_essay_1")
    kept = tables.first_copies(train)
    assert kept.columns == train.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, tables.distinct_train(train).collect()))


def test_long_texts_are_not_shuffled(spark, sf0001, tmp_path):
    rows = tables.train_applications(spark, sf0001)
    path = str(tmp_path / "train_applications.parquet")
    rows.union(rows.limit(40)).repartition(8).write.parquet(path)
    tables.test_applications(spark, sf0001).write.parquet(str(tmp_path / "test_applications.parquet"))
    with_copies = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")  # a task for each file, as for large ones
    try:
        found = tables.distinct_applications(spark, str(tmp_path), ["project_essay_1"], texts=True)
        assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.where("split = 'train'").count() == found.where("split = 'train'").select(F.col("id")).distinct().count() == rows.select("id").distinct().count()
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", with_copies)

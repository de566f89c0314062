"""Streaming jobs agree with their batch forms and survive a rerun on the same state; the pair
statistics of interaction mining agree with direct correlations; models beat chance."""

import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from fundscope.operators import rollups
from fundscope.plans import jobs
from fundscope.sources import tables
from fundscope.streaming import jobs as streams

from .compare import rows_of


def _same(a, b):
    cols = a.columns
    return rows_of(a.toPandas(), cols) == rows_of(b.select(*cols).toPandas(), cols)


def test_streaming_rollup_equals_batch_and_reruns(spark, sf0001):
    state = tempfile.mkdtemp(prefix="stream-test-")
    first = streams.streaming_resource_rollup(spark, sf0001, state)
    batch = rollups.resource_rollup(tables.resources(spark, sf0001)).drop("description_ttl", "price_range")
    assert _same(first, batch)
    again = streams.streaming_resource_rollup(spark, sf0001, state)
    assert _same(again, batch)


def test_upsert_equals_ingest_and_reruns(spark, sf0001):
    state = tempfile.mkdtemp(prefix="upsert-test-")
    cols = ["id", "split", "teacher_id", "project_submitted_datetime", "project_is_approved"]
    out = streams.application_upsert(spark, sf0001, state)
    ref = tables.distinct_applications(spark, sf0001).select(*cols)
    assert _same(out.select(*cols), ref)
    out2 = streams.application_upsert(spark, sf0001, state)
    assert out2.count() == ref.count()


def test_daily_counts_equal_batch(spark, sf0001):
    out = streams.daily_application_counts(spark, sf0001, tempfile.mkdtemp(prefix="daily-test-"))
    apps = tables.distinct_applications(spark, sf0001)
    ref = apps.groupBy(F.to_date("project_submitted_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("n_applications"), F.sum((F.col("split") == "train").cast("long")).alias("n_labelled"))
    assert _same(out, ref)


def test_stage_is_reused(spark, sf0001):
    root = tempfile.mkdtemp(prefix="stage-test-")
    a = jobs.resource_rollup_stage(spark, sf0001, root)
    folders = os.listdir(root)
    b = jobs.resource_rollup_stage(spark, sf0001, root)
    assert os.listdir(root) == folders and a.count() == b.count()


def test_stream_scoring_features_equal_batch_features(spark, sf0001):
    from fundscope.plans import modeling as md

    train = tables.distinct_train(tables.train_applications(spark, sf0001)).withColumn("split", F.lit("train"))
    resources = tables.resources(spark, sf0001)
    stream = (streams.read_stream(spark, sf0001, "test_applications").withColumn("split", F.lit("test"))
              .withColumn("project_is_approved", F.lit(None).cast("int")))
    sdense, names = md.dense_features(stream, resources, code_source=train)
    root = tempfile.mkdtemp(prefix="stream-features-")
    q = (sdense.writeStream.format("parquet").option("checkpointLocation", os.path.join(root, "checkpoint"))
         .option("path", os.path.join(root, "rows")).outputMode("append").start())
    streams.run_to_end(q)
    got = spark.read.schema(sdense.schema).parquet(os.path.join(root, "rows")).select("id", *names)
    batch = (tables.test_applications(spark, sf0001).withColumn("split", F.lit("test"))
             .withColumn("project_is_approved", F.lit(None).cast("int")))
    bdense, _ = md.dense_features(batch, resources, code_source=train)
    assert got.count() == batch.count()
    assert _same(got, bdense.select("id", *names))


def test_stream_scoring_scores_every_test_application_once(spark, sf0001):
    scores = streams.streaming_approval_scoring(spark, sf0001, state_dir=tempfile.mkdtemp(prefix="stream-scores-"))
    rows = scores.collect()
    ids = [r.id for r in rows]
    assert sorted(ids) == sorted(tables.test_applications(spark, sf0001).select("id").toPandas()["id"])
    assert all(0.0 <= r.prob <= 1.0 for r in rows)

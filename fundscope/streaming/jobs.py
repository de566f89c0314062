"""Structured Streaming versions of the rollup, ingest, daily counts and scoring jobs.

Every stream reads parquet files under a declared schema, keeps its progress in a checkpoint
folder and writes through an exactly-once path:

* append-only results (ingest, scoring) go to the file sink, whose commit log makes a restart
  replay no row twice;
* aggregations run in update mode and each micro-batch's changed rows are written to a folder
  named by the batch id (overwritten if the batch is replayed), so the result table is the latest
  version of each key across batch folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundscope.functions.numeric import cents, from_cents, safe_div
from fundscope.operators import rollups as ru
from fundscope.plans import modeling as md
from fundscope.session import work_dir
from fundscope.sources import stage, tables
from fundscope.sources.stage import fs_path

# Bytes of files that a micro-batch takes.
BATCH_SIZE = 1 << 30
STREAM_COLUMNS = ["id", "split", "teacher_id", "project_submitted_datetime", "project_is_approved"]


def read_stream(spark: SparkSession, base_dir: str, name: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """A table of ``base_dir`` as a file stream under its declared schema.

    A micro-batch takes waiting files up to ``batch_size`` bytes, and one file at least. Every batch visits the
    whole state, so many small files in batches of their own would cost far more than their rows.

    A table stored as a folder of part files is streamed as that folder; a table stored as one
    file is streamed from its parent folder, filtered to that file name.
    """
    path = tables.table_path(base_dir, name)
    reader = spark.readStream.schema(tables.SCHEMAS[name]).option("maxBytesPerTrigger", batch_size)
    fs, p = fs_path(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available, then stop (batch-style use of a stream)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def write_changelog(updates: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Write each micro-batch's updated rows to ``out_dir/batch=<id>`` (idempotent per batch)."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            os.path.join(out_dir, f"batch={batch_id}"))

    return (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(per_batch).start())


def latest_per_key(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The last written version of each key across the batch folders of a changelog."""
    log = spark.read.parquet(out_dir)
    value_cols = [c for c in log.columns if c not in keys and c not in ("_batch", "batch")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])

# ---------------------------------------------------------------- resource rollup


def rollup_updates(lines: DataFrame) -> DataFrame:
    """Streaming per-id rollup state (all lines received, repeats included)."""
    r = lines.select("id", "quantity", "price", cents("price").alias("_c"))
    agg = r.groupBy("id").agg(
        F.count("price").alias("price_count"), F.sum("_c").alias("_cents"),
        F.min("price").alias("price_min"), F.max("price").alias("price_max"),
        F.collect_set("price").alias("_prices"), F.max(F.col("price").isNull().cast("int")).alias("_has_null"),
        F.sum("quantity").alias("quantity_sum"), F.min("quantity").alias("quantity_min"),
        F.max("quantity").alias("quantity_max"), F.avg("quantity").alias("quantity_mean"))
    price_sum = from_cents("_cents")
    return agg.select(
        "id", "price_count", price_sum.alias("price_sum"), "price_min", "price_max",
        safe_div(price_sum, F.col("price_count")).alias("price_mean"),
        (F.size("_prices") + F.col("_has_null")).cast("long").alias("price_unique"),
        F.col("quantity_sum").cast("long").alias("quantity_sum"), "quantity_min", "quantity_max", "quantity_mean",
        safe_div(price_sum, F.col("quantity_sum")).alias("mean_price"))


def streaming_resource_rollup(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Maintain the per-application rollup while resource lines arrive; returns the final table."""
    root = state_dir or work_dir(spark, "streaming_resource_rollup")
    q = write_changelog(rollup_updates(read_stream(spark, base_dir, "resources")),
                        os.path.join(root, "changes"), os.path.join(root, "checkpoint"))
    run_to_end(q)
    return latest_per_key(spark, os.path.join(root, "changes"), ["id"])

# ---------------------------------------------------------------- applications


def application_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled and unlabelled applications as one stream with a split tag."""
    tr = read_stream(spark, base_dir, "train_applications").withColumn("split", F.lit("train"))
    ts = read_stream(spark, base_dir, "test_applications").withColumn("split", F.lit("test")).withColumn(
        "project_is_approved", F.lit(None).cast("int"))
    return tr.select(*STREAM_COLUMNS).unionByName(ts.select(*STREAM_COLUMNS))


def application_upsert(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge arriving applications into a table keyed by id: new ids are inserted, repeats (copies)
    are ignored by the stream's deduplication state; the file sink's commit log makes a restart
    replay nothing twice."""
    root = state_dir or work_dir(spark, "application_upsert")
    out = os.path.join(root, "table")
    q = (application_stream(spark, base_dir).dropDuplicates(["id"]).writeStream.format("parquet")
         .option("checkpointLocation", os.path.join(root, "checkpoint")).option("path", out)
         .outputMode("append").start())
    run_to_end(q)
    return spark.read.schema(application_stream(spark, base_dir).schema).parquet(out).select(*STREAM_COLUMNS)


def daily_application_counts(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Applications per submission day (and labelled ones) from the application stream; late rows
    update their own day, repeated rows count once."""
    root = state_dir or work_dir(spark, "daily_application_counts")
    apps = application_stream(spark, base_dir).dropDuplicates(["id"])
    counts = apps.groupBy(F.to_date("project_submitted_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("n_applications"),
        F.sum((F.col("split") == "train").cast("long")).alias("n_labelled"))
    q = write_changelog(counts, os.path.join(root, "changes"), os.path.join(root, "checkpoint"))
    run_to_end(q)
    return latest_per_key(spark, os.path.join(root, "changes"), ["day"])

# ---------------------------------------------------------------- scoring


def streaming_approval_scoring(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Fit the baseline model on labelled applications, then score unlabelled applications as
    they arrive, with the rollup and code dictionaries fixed at fit time; each id is scored once.

    The model and both tables are stored in ``state_dir`` before the stream starts, and a restart loads
    them, so that all scores come from one model.
    """
    root = state_dir or work_dir(spark, "streaming_approval_scoring")
    rollup, codes, fitted = (os.path.join(root, name) for name in ("rollup", "codes", "fitted"))

    def fit():
        train = tables.train_applications(spark, base_dir).withColumn("split", F.lit("train"))
        roll = stage.materialize(ru.resource_rollup(tables.resources(spark, base_dir)).select("id", *md.ROLLUP_FEATURES), rollup, reuse=False)
        dense, names = md.fitted_features(train, roll, stage.materialize(md.fit_category_codes(train), codes, reuse=False))
        return md.gbt().fit(md.training_rows(md.assemble(dense, names).select("id", F.col("project_is_approved").alias("label"), "features")))

    model = md.stored_model(spark, fitted, fit)
    stream = (read_stream(spark, base_dir, "test_applications").withColumn("split", F.lit("test"))
              .withColumn("project_is_approved", F.lit(None).cast("int")))
    dense, names = md.fitted_features(stream, spark.read.parquet(rollup), spark.read.parquet(codes))
    scored = md.positive_probability(model, md.assemble(dense, names))
    out = os.path.join(root, "scores")
    q = (scored.writeStream.format("parquet").option("checkpointLocation", os.path.join(root, "checkpoint"))
         .option("path", out).outputMode("append").start())
    run_to_end(q)
    return spark.read.schema("id string, prob double").parquet(out)

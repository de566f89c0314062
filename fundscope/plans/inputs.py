"""Shared inputs of the jobs: distinct applications, their five texts and the numeric features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions import text as tx
from fundscope.operators.rollups import resource_rollup_wide
from fundscope.sources import tables

# Names of the five texts of an application, in the order used for pairs and feature offsets.
FIVE_TEXTS = ["text_1", "text_2", "resource_summary", "resource_description", "title"]


def labelled(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Labelled applications, one row per id."""
    tr = tables.train_applications(spark, base_dir)
    if columns is not None:
        tr = tr.select(*dict.fromkeys(["id", *columns, "project_is_approved"]))
    return tables.distinct_train(tr)


def five_texts(spark: SparkSession, base_dir: str, extra: list[str] | None = None) -> DataFrame:
    """``(id, text_1, text_2, resource_summary, resource_description, title, extra...)`` per distinct
    application: the merged essays, the summary, the resource descriptions joined by a blank
    (missing when the application has no line) and the title."""
    apps = tables.distinct_applications(spark, base_dir, columns=[
        "project_essay_1", "project_essay_2", "project_essay_3", "project_essay_4",
        "project_resource_summary", "project_title", *(extra or [])], texts=True)
    t1, t2 = tx.merged_essays("project_essay_1", "project_essay_2", "project_essay_3", "project_essay_4")
    desc = resource_rollup_wide(tables.resources(spark, base_dir)).select("id", "resource_description")
    base = apps.select("id", "split", "project_is_approved", t1.alias("text_1"), t2.alias("text_2"),
                       F.col("project_resource_summary").alias("resource_summary"),
                       F.col("project_title").alias("title"), *(extra or []))
    return base.join(desc, "id", "left").select("id", "split", "project_is_approved", *FIVE_TEXTS, *(extra or []))

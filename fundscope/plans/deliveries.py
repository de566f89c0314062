"""Keeps the resource rollup up to date while further files of resource lines arrive.

Each run reads only the files that no earlier run has read and stores their lines as partial rollups, one
row for each application, together with the files' names. The rollup is merged from these parts, whatever
files the lines of an application came in.
"""

from __future__ import annotations

import hashlib
import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators.rollups import merged_rollup, partial_rollup
from fundscope.sources import stage
from fundscope.sources.tables import RESOURCE_SCHEMA

log = logging.getLogger(__name__)


def complete_parts(spark: SparkSession, root: str) -> list[str]:
    """The parts that were stored to the end. A part's file names are written last."""
    fs, place = stage.fs_path(spark, os.path.join(root, "parts", "*", "files", "_SUCCESS"))
    return sorted(os.path.dirname(os.path.dirname(s.getPath().toString())) for s in fs.globStatus(place) or [])


def new_files(spark: SparkSession, incoming: str, parts: list[str]) -> list[str]:
    """Files in the folder ``incoming`` whose names are in none of the ``parts``. Contents are not read."""
    name = F.element_at(F.split("path", "/"), -1)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    found = reader.load(incoming).select("path", name.alias("name"))
    if parts:
        found = found.join(spark.read.schema("name string").parquet(*[os.path.join(p, "files") for p in parts]), "name", "left_anti")
    return [r["path"] for r in found.groupBy("name").agg(F.min("path").alias("path")).orderBy("name").collect()]


def update_rollup_stage(spark: SparkSession, incoming: str, root: str) -> DataFrame:
    """The resource rollup over all files of lines that have arrived in the folder ``incoming``, kept in the
    folder ``root``.

    A file counts once, under its name, even if it is delivered again. A run that is stopped leaves either a
    complete part or one that the next run passes over, so no line is lost or counted twice. Runs on one
    ``root`` have to follow each other.
    """
    parts = complete_parts(spark, root)
    files = new_files(spark, incoming, parts)
    if files:
        part = os.path.join(root, "parts", uuid.uuid4().hex)
        partial_rollup(spark.read.schema(RESOURCE_SCHEMA).parquet(*files)).write.parquet(os.path.join(part, "rollup"))
        names = spark.createDataFrame([(os.path.basename(f),) for f in files], "name string")
        names.write.parquet(os.path.join(part, "files"))
        parts = complete_parts(spark, root)
    log.info("%d new files; the rollup has %d parts", len(files), len(parts))
    if not parts:
        return merged_rollup(partial_rollup(spark.createDataFrame([], RESOURCE_SCHEMA)))
    version = hashlib.sha256("\n".join(map(os.path.basename, parts)).encode()).hexdigest()[:20]
    merged = merged_rollup(spark.read.parquet(*[os.path.join(p, "rollup") for p in parts]))
    return stage.materialize(merged, os.path.join(root, "versions", version))

"""Stages: results written once to the shared folder and reused by later runs.

A stage folder is named after a fingerprint of its inputs (file names, sizes and modification
times), so a changed input never reuses an old result. A stage is complete only when Spark's
commit protocol has written its ``_SUCCESS`` marker: a run stopped half-way leaves no marker, and
the next run rebuilds that folder with an overwrite.
"""

from __future__ import annotations

import hashlib
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raise this when a change makes stored stages or models outdated.
LOGIC_VERSION = 3

log = logging.getLogger(__name__)


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def input_fingerprint(spark: SparkSession, frames: list[DataFrame], salt: str = "") -> str:
    """Digest of the files behind ``frames`` (name, size, modification time), of ``salt`` and of the
    logic's version. Spark lists the files; their contents are not read."""
    files = [f for df in frames for f in df.inputFiles()]
    marks = spark.read.format("binaryFile").load(files).agg(
        F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first() if files else ()
    return hashlib.sha256(f"{salt}|{LOGIC_VERSION}|{[str(m) for m in marks]}".encode()).hexdigest()[:20]


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def materialize(df: DataFrame, path: str, reuse: bool = True) -> DataFrame:
    """Write ``df`` as parquet at ``path`` unless a complete stage is already there; return the
    stored rows. Re-running after a stop rebuilds an incomplete folder."""
    spark = df.sparkSession
    if reuse and is_complete(spark, path):
        log.info("reusing complete stage %s", path)
        return spark.read.parquet(path)
    df.write.mode("overwrite").parquet(path)
    log.info("wrote stage %s", path)
    return spark.read.parquet(path)

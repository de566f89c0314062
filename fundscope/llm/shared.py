"""Small helpers of the corpus operators."""

from __future__ import annotations

import io
import os
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import fundscope
from fundscope.session import work_dir
from fundscope.sources.stage import fs_path

PACKAGE = Path(fundscope.__file__).parent
BROADCAST_BYTES = 32 << 20
served: set[str] = set()  # applications that have the package


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder in the cluster's shared folder and read back.

    Later steps read the files and survive lost executors without computing ``df`` again. The
    files' size is known to the optimizer, which then broadcasts ``df`` only where it is small.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if its values take at most ``BROADCAST_BYTES``, so that the other
    side of a join need not be shuffled. A larger ``df`` is joined by a shuffle."""
    width = [F.coalesce(F.octet_length(f"`{c}`"), F.lit(0)) if kind in ("string", "binary") else F.lit(8) for c, kind in df.dtypes]
    size = df.agg(F.sum(sum(width[1:], width[0]).cast("long"))).first()[0]
    return F.broadcast(df) if (size or 0) <= BROADCAST_BYTES else df


def hash_without_key(docs: DataFrame, key: str) -> Column:
    """A hash of the other columns for rows without a key, null for all others."""
    plain = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    return F.when(F.col(key).isNull(), F.xxhash64(*plain))


def unused(df: DataFrame, *names: str) -> list[str]:
    """``names``, each lengthened until ``df`` has no such column."""
    taken, found = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
        taken.add(name.lower())
    return found


def send_package(spark: SparkSession) -> None:
    """Let Python workers import this package, so that what they load and learn (tokenizers, words)
    lasts from task to task. It is sent once per application, through the shared folder."""
    app = spark.sparkContext.applicationId
    if app not in served:
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w") as archive:
            for file in PACKAGE.rglob("*.py"):
                archive.write(file, file.relative_to(PACKAGE.parent))
        path = os.path.join(work_dir(spark, "package"), f"{PACKAGE.name}.zip")
        files, place = fs_path(spark, path)
        out = files.create(place)
        out.write(data.getvalue())
        out.close()
        spark.sparkContext.addPyFile(path)
        served.add(app)

"""Declared schemas and readers for the application, resource and lexicon tables.

Inputs are read with an explicit schema (no inference), so a drifted file fails at read time
instead of silently changing types downstream. ``distinct_applications`` is the one place where
labelled and unlabelled applications meet: labelled copies collapse to one row per id, the split
is tagged, and the label is null for unlabelled rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscope.session import work_dir

_APPLICATION_FIELDS = [
    ("id", T.StringType()),
    ("teacher_id", T.StringType()),
    ("teacher_prefix", T.StringType()),
    ("school_state", T.StringType()),
    ("project_submitted_datetime", T.TimestampNTZType()),
    ("project_grade_category", T.StringType()),
    ("project_subject_categories", T.StringType()),
    ("project_subject_subcategories", T.StringType()),
    ("project_title", T.StringType()),
    ("project_essay_1", T.StringType()),
    ("project_essay_2", T.StringType()),
    ("project_essay_3", T.StringType()),
    ("project_essay_4", T.StringType()),
    ("project_resource_summary", T.StringType()),
    ("teacher_number_of_previously_posted_projects", T.LongType()),
]

TEST_APPLICATION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in _APPLICATION_FIELDS])
TRAIN_APPLICATION_SCHEMA = T.StructType(
    TEST_APPLICATION_SCHEMA.fields + [T.StructField("project_is_approved", T.IntegerType(), True)]
)
RESOURCE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType(), True),
    T.StructField("description", T.StringType(), True),
    T.StructField("quantity", T.IntegerType(), True),
    T.StructField("price", T.DoubleType(), True),
])
SUBMISSION_SCHEMA = T.StructType([
    T.StructField("id", T.StringType(), True),
    T.StructField("project_is_approved", T.DoubleType(), True),
])
STOP_WORD_SCHEMA = T.StructType([T.StructField("word", T.StringType(), True)])
LEMMA_SCHEMA = T.StructType([
    T.StructField("token", T.StringType(), True),
    T.StructField("lemma", T.StringType(), True),
])

SCHEMAS = {
    "train_applications": TRAIN_APPLICATION_SCHEMA,
    "test_applications": TEST_APPLICATION_SCHEMA,
    "resources": RESOURCE_SCHEMA,
    "sample_submission": SUBMISSION_SCHEMA,
    "stop_words": STOP_WORD_SCHEMA,
    "lemma_lexicon": LEMMA_SCHEMA,
}

# Column order of the combined application table.
APPLICATION_COLUMNS = ["id", "split"] + [n for n, _ in _APPLICATION_FIELDS[1:]] + ["project_is_approved"]


# Places of repeated rows that a join sends to every executor (some 100 bytes each).
BROADCAST_PLACES = 500_000


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside an input folder (one parquet file or folder per table)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table under its declared schema (tables without one are read as stored)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_original(spark: SparkSession, path: str, name: str, rejected: str = "rejected") -> DataFrame:
    """Table ``name`` from its original comma-separated file, under the declared schema.

    Values are kept as written: quoted fields may hold line breaks, an empty field is null and a quoted
    empty one is ''. A record that does not fit the declared types keeps the fields that do; its text
    is in the column ``rejected``, which is null for all others.
    """
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField(rejected, T.StringType())])
    return spark.read.schema(schema).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(
        path, header=True, multiLine=True, quote='"', escape='"', lineSep="\n", emptyValue="", nullValue="\x00",
        columnNameOfCorruptRecord=rejected, maxCharsPerColumn=-1)


def train_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "train_applications")


def test_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "test_applications")


def resources(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "resources")


def distinct_on_id(df: DataFrame) -> DataFrame:
    """One row per id, for tables whose rows with equal ids are exact copies.

    Rows are hash-partitioned on ``id`` once and copies removed by a hash aggregation inside each
    partition (no sort, no second shuffle); the output stays partitioned by ``id`` for later
    per-application aggregations, joins and windows.
    """
    return df.repartition("id").distinct()


def first_copies(df: DataFrame, key: str = "id") -> DataFrame:
    """``df``, read from Parquet files, without the rows whose ``key`` also stands in an earlier place.

    Only keys and their places in the files are shuffled. The places of later copies are written to the shared
    folder and taken out where the rows lie, so wide rows are never moved unless a large part of them are
    copies.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    places = df.select(key, place.alias("place"))
    repeated = places.groupBy(key).agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = places.join(repeated, key).where("place != first").select("place.*")
    path = os.path.join(work_dir(df.sparkSession, "later_copies"), "places")
    later.write.parquet(path)
    later = df.sparkSession.read.schema(later.schema).parquet(path)
    if later.count() <= BROADCAST_PLACES:
        later = F.broadcast(later)
    own = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return own.join(later, (F.col("_file") == F.col("file_path")) & (F.col("_row") == F.col("row_index")), "left_anti").drop("_file", "_row")


def distinct_train(train: DataFrame) -> DataFrame:
    """One row per labelled application id (repeated rows are exact copies)."""
    return distinct_on_id(train)


def application_rows(train: DataFrame, test: DataFrame) -> DataFrame:
    """All labelled and unlabelled rows, repeated ones included, with a ``split`` tag and a null label
    for unlabelled rows."""
    cols = [c for c in APPLICATION_COLUMNS if c in set(train.columns) | {"split"}]
    tr = train.withColumn("split", F.lit("train"))
    ts = test.withColumn("split", F.lit("test")).withColumn("project_is_approved", F.lit(None).cast("int"))
    return tr.select(*cols).unionByName(ts.select(*cols))


def combine_applications(train: DataFrame, test: DataFrame) -> DataFrame:
    """One row per application id over labelled and unlabelled rows, with a ``split`` tag and a
    null label for unlabelled rows.

    The union is deduplicated on ``id`` by ``distinct_on_id`` (labelled copies are identical;
    unlabelled ids are unique and disjoint from labelled ones). Its output is hash-partitioned by
    ``id``, which later per-application aggregations and windows reuse without a new shuffle.
    """
    return distinct_on_id(application_rows(train, test))


def distinct_applications(spark: SparkSession, base_dir: str, columns: list[str] | None = None, texts: bool = False) -> DataFrame:
    """Labelled and unlabelled applications, one row per id (see ``combine_applications``).

    With ``texts`` repeated rows are found by their ids and taken out where they lie, as long texts cost more
    to shuffle than it takes to read the ids first. Tables too small to be read by all tasks are shuffled even
    then, which spreads the work on their texts.

    ``columns`` prunes the read to what the caller needs; ``id``, ``split`` and the label are
    always kept. Pruning happens before the deduplication shuffle.
    """
    tr = train_applications(spark, base_dir)
    ts = test_applications(spark, base_dir)
    if columns is not None:
        wanted = set(columns) | {"id"}
        keep = [c for c in APPLICATION_COLUMNS if c in wanted and c not in ("split", "project_is_approved")]
        tr = tr.select(*keep, "project_is_approved")
        ts = ts.select(*keep)
    if texts and tr.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism:
        return application_rows(first_copies(tr), ts)
    return combine_applications(tr, ts)

"""Ties at percentiles, exact profiles, stages across sessions and original text files."""

import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F
from fundscope.operators import textfeatures as tf
from fundscope.operators.stats import pearson_p_value
from fundscope.sources import tables


def test_only_whole_digit_tokens_are_dropped(spark):
    docs = spark.createDataFrame([("p", "t", "room 12 12\n x")], "id string, text_column string, text string")
    words = spark.createDataFrame([("of", "of")], "token string, lemma string")
    assert tf.clean_tokens(docs, words.select(F.col("token").alias("word")), words).first().clean_text == "room 12\n x"


def test_p_values_of_known_student_t():
    # Two-sided 5 % points of Student's t: 2.228139 with 10 degrees of freedom, 1.962339 with 1000.
    t, free = np.array([2.228139, 1.962339]), np.array([10, 1000])
    assert np.allclose(pearson_p_value(t / np.sqrt(free + t ** 2), free + 2), 0.05, atol=1e-6)


SESSION = """
import sys
from fundscope.plans import jobs
from fundscope.session import build_session
spark = build_session("local[2]", shuffle_partitions=2, extra={"spark.checkpoint.dir": sys.argv[1]})
print("ROWS", jobs.resource_rollup_stage(spark, sys.argv[2]).count())
"""


def test_stage_is_reused_by_later_sessions_and_rebuilt_if_incomplete(sf0001, tmp_path):
    def stage_files():
        subprocess.run([sys.executable, "-c", SESSION, str(tmp_path), sf0001], check=True, capture_output=True)
        stages = tmp_path / "fundscope" / "stages"
        return {p: os.stat(p).st_mtime_ns for p in stages.rglob("*") if p.is_file()}

    first = stage_files()
    assert first and stage_files() == first
    next(p for p in first if p.name == "_SUCCESS").unlink()
    rebuilt = stage_files()
    assert rebuilt != first and any(p.name == "_SUCCESS" for p in rebuilt)


@pytest.mark.parametrize("name", ["train_applications", "test_applications", "resources"])
def test_original_files_equal_the_tables(spark, small_dir, tmp_path, name):
    table = tables.read_table(spark, small_dir, name)
    table.write.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(
        str(tmp_path / name), header=True, escape='"', quote='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    read = tables.read_original(spark, str(tmp_path / name), name).cache()
    assert read.where("rejected is not null").count() == 0
    assert read.drop("rejected").exceptAll(table).count() == 0 and read.count() == table.count()


def test_original_file_rules(spark, tmp_path):
    # Made-up lines: an empty and a quoted empty field, line breaks, quotes, backslashes, and a price that is no number.
    path = tmp_path / "lines.csv"
    path.write_bytes('id,description,quantity,price\np1,,1,2.50\np2,"",2,3\np3," a ""b"", \\\\n\r\nNA ",3,4\np4,null,4,cheap\n'.encode())
    rows = {r.id: r for r in tables.read_original(spark, str(path), "resources").collect()}
    assert [rows[i].description for i in ("p1", "p2", "p3", "p4")] == [None, "", ' a "b", \\\\n\r\nNA ', "null"]
    assert rows["p1"].price == 2.5 and rows["p1"].rejected is None and "cheap" in rows["p4"].rejected

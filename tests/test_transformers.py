"""Saved encoders and models: what they give after loading, for all rows or for one alone."""

import os

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from fundscope.operators.transformers import DateFields, TermCodes, TextStatistics, ValueCodes
from fundscope.plans import jobs, saved_scoring
from fundscope.sources import tables


def test_saved_encoders_give_the_mapped_features(spark, small_dir, tmp_path):
    stages = [DateFields(inputCol="project_submitted_datetime"),
              TextStatistics(inputCols=["project_essay_1", "project_essay_2"], outputCols=["essay_1", "essay_2"]),
              ValueCodes(inputCols=["school_state", "project_grade_category", "teacher_prefix"],
                         outputCols=["school_state_code", "grade_code", "prefix_code"])]
    Pipeline(stages=stages).fit(tables.distinct_applications(spark, small_dir)).save(str(tmp_path / "encoders"))
    later = spark.newSession()
    model = PipelineModel.read().session(later).load(str(tmp_path / "encoders"))
    expected = jobs.mapper_features(spark, small_dir)
    found = model.transform(tables.distinct_applications(later, small_dir)).select(*expected.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_value_codes(spark):
    rows = spark.createDataFrame([("b", "x"), ("a", None), ("b", "x")], "v string, w string")
    model = ValueCodes(inputCols=["v", "w"], outputCols=["v_code", "w_code"]).fit(rows)
    later = spark.createDataFrame([("a", "nan"), ("B", "x"), (None, None), ("b", "x")], "v string, w string").withColumn("v_code", F.lit("old"))
    found = {(r.v, r.w): (r.v_code, r.w_code) for r in model.transform(later).collect()}
    assert found == {("a", "nan"): (0, 0), ("B", "x"): (None, 1), (None, None): (None, 0), ("b", "x"): (1, 1)}


@pytest.mark.parametrize(("terms", "expected"), [
    (None, {"B,a": [2, 3], "a": [2], None: [0], "new": []}),
    ("split(lower(translate(text, ' ', '')), ',')", {"B,a": [0, 1], "a": [0], None: [], "new": []})])
def test_callers_own_terms(spark, tmp_path, terms, expected):
    """The second expression drops blanks and gives a missing text no terms."""
    rows = spark.createDataFrame([("a, b",), ("b,a",), (None,)], "v string")
    stage = TermCodes(inputCol="v", outputCol="codes", **({"terms": terms} if terms else {}))
    Pipeline(stages=[stage]).fit(rows).save(str(tmp_path / "terms"))
    later = spark.createDataFrame([(v,) for v in expected] * 2, "v string")
    found = PipelineModel.load(str(tmp_path / "terms")).transform(later).collect()
    assert len(found) == 2 * len(expected) and {r.v: r.codes for r in found} == expected


def test_saved_model_scores_each_row_alone(spark, sf0001, tmp_path):
    columns = ["id", *saved_scoring.ESSAYS, *saved_scoring.CODES, "project_submitted_datetime"]
    path = os.path.join(tmp_path, "model")
    saved_scoring.fit_and_save(jobs.labelled(spark, sf0001, columns), path, settings={"maxIter": 3})
    rows = tables.test_applications(spark, sf0001).select(*columns)
    together = {r.id: r for r in saved_scoring.score_saved(rows, path).collect()}
    assert len(together) == rows.count() and all(0 <= r.prob <= 1 for r in together.values())
    one = rows.first()
    assert saved_scoring.score_saved(rows.where(F.col("id") == one.id), path).collect() == [together[one.id]]
    odd = spark.createDataFrame([tuple("new" if c == "id" else None for c in columns)], rows.schema)
    assert saved_scoring.score_saved(odd, path).first().prob is not None

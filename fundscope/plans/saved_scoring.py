"""Scoring from a saved model: encoders, vocabulary and classifier are fitted on labelled applications,
saved as one pipeline, and score applications that arrive later from the saved files alone."""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators.transformers import COMMA_TERMS, DateFields, TermCodes, TextStatistics, ValueCodes
from fundscope.plans.inputs import labelled
from fundscope.plans.modeling import gbt
from fundscope.session import work_dir
from fundscope.sources import tables

ESSAYS = {f"project_essay_{i}": f"essay_{i}" for i in range(1, 5)}
CODES = {"teacher_prefix": "prefix_code", "school_state": "state_code", "project_grade_category": "grade_code",
         "project_subject_categories": "category_code", "project_subject_subcategories": "subcategory_code"}
TERMS = "subcategory_terms"
NUMBERS = ["year", "month", "day", "quarter", "weekday", "hour", "minute", *[f"{e}_{s}" for e in ESSAYS.values() for s in ("len", "wc")]]


def application_encoders(terms: str = COMMA_TERMS) -> list:
    """Stages for date fields, essay statistics, codes of five category columns, and codes of the terms that
    the SQL expression ``terms`` makes of the sub-categories."""
    return [DateFields(inputCol="project_submitted_datetime"),
            TextStatistics(inputCols=[*ESSAYS], outputCols=[*ESSAYS.values()]),
            ValueCodes(inputCols=[*CODES], outputCols=[*CODES.values()]),
            TermCodes(inputCol="project_subject_subcategories", outputCol=TERMS, terms=terms)]


def application_pipeline(terms: str = COMMA_TERMS, settings: dict | None = None) -> Pipeline:
    """The encoders and a boosted-tree classifier over their columns. Values that were not there in
    training count as -1."""
    filled = {c: f"{c}_filled" for c in CODES.values()}
    features = ", ".join(f"coalesce({c}, -1) AS {f}" for c, f in filled.items())
    return Pipeline(stages=[
        *application_encoders(terms),
        SQLTransformer(statement=f"SELECT *, {features}, transform({TERMS}, t -> string(t)) AS term_names FROM __THIS__"),
        CountVectorizer(inputCol="term_names", outputCol="term_marks", binary=True),
        VectorAssembler(inputCols=[*NUMBERS, *filled.values(), "term_marks"], outputCol="features", handleInvalid="keep"),
        gbt(settings)])


def fit_and_save(train: DataFrame, path: str, terms: str = COMMA_TERMS, settings: dict | None = None) -> None:
    """Fit the pipeline on labelled applications, one row for each, and save it at the new folder ``path``."""
    application_pipeline(terms, settings).fit(train.withColumn("label", F.col("project_is_approved").cast("double"))).save(path)


def score_saved(applications: DataFrame, path: str) -> DataFrame:
    """Encoded columns and approval probability of each application, by the pipeline saved at ``path``."""
    model = PipelineModel.read().session(applications.sparkSession).load(path)
    return model.transform(applications).select("id", *NUMBERS, *CODES.values(), TERMS, vector_to_array("probability")[1].alias("prob"))


def saved_model_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit on the labelled applications, save, and score the others in a session of their own."""
    columns = [*ESSAYS, *CODES, "project_submitted_datetime"]
    path = os.path.join(work_dir(spark, "saved_model"), "pipeline")
    fit_and_save(labelled(spark, base_dir, columns), path)
    return score_saved(tables.test_applications(spark.newSession(), base_dir).select("id", *columns), path)

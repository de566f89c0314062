"""Whole scoring and report jobs on the smallest tables, with few boosting rounds, and streams that are
stopped and go on with further files."""

import os
import shutil

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from fundscope.operators import rollups
from fundscope.plans import jobs
from fundscope.plans import modeling as md
from fundscope.sources import tables
from fundscope.streaming import jobs as streams


@pytest.fixture
def few_rounds(monkeypatch):
    monkeypatch.setattr(md, "TUNED_GBT", dict(md.TUNED_GBT, maxIter=2))
    monkeypatch.setattr(md, "FOLD_GBT", dict(md.FOLD_GBT, maxIter=2))


def test_text_vectors_equal_the_tfidf_weights(spark, sf0001):
    framed, names = md.tfidf_frame(spark, sf0001, jobs.tfidf_docs(spark, sf0001), jobs.TFIDF_SIZES)
    weights = {(r.id, f"{r.text_column}:{r.term}"): r.weight for r in jobs.tfidf_features(spark, sf0001).collect()}
    place = {name: i for i, name in enumerate(names)}
    vectors = {r.id: r.v for r in framed.select("id", vector_to_array("features").alias("v")).collect()}
    assert all(vectors[i][place[name]] == pytest.approx(w) for (i, name), w in weights.items())
    assert sum(x != 0 for v in vectors.values() for x in v[-sum(":" in n for n in names):]) == len(weights)


def test_report_holds_the_results_of_its_parts(spark, sf0001):
    rows = jobs.exploratory_report(spark, sf0001).cache()
    assert rows.where("section = 'distinct_teachers'").first().n == jobs.distinct_teachers(spark, sf0001).first().n_teachers
    states = {r.school_state: r.num for r in jobs.approval_rate_by_state(spark, sf0001).collect()}
    assert {r.key: r.n for r in rows.where("section = 'rate:school_state'").collect()} == states


def test_streamed_rollup_goes_on_with_further_files(spark, sf0001, tmp_path):
    lines = tables.resources(spark, sf0001)
    lines.repartition(5).write.parquet(str(tmp_path / "all"))
    files = sorted((tmp_path / "all").glob("*.parquet"))
    (tmp_path / "resources.parquet").mkdir()
    for part in (files[:3], files[3:]):
        for file in part:
            shutil.copy(file, tmp_path / "resources.parquet")
        got = streams.streaming_resource_rollup(spark, str(tmp_path), str(tmp_path / "state"))
    batch = rollups.resource_rollup(lines).select(*got.columns)
    assert got.count() == batch.count() and got.exceptAll(batch).count() == 0


def test_restarted_scoring_keeps_its_model(spark, sf0001, tmp_path):
    first = {r.id: r.prob for r in streams.streaming_approval_scoring(spark, sf0001, str(tmp_path)).collect()}
    saved = {p: os.stat(p).st_mtime_ns for name in ("fitted", "rollup", "codes") for p in (tmp_path / name).rglob("*")}
    again = streams.streaming_approval_scoring(spark, sf0001, str(tmp_path))
    assert {r.id: r.prob for r in again.collect()} == first and again.count() == len(first)
    assert saved and all(os.stat(p).st_mtime_ns == at for p, at in saved.items())
    assert again.agg(F.count_if(F.col("prob").isNull())).first()[0] == 0

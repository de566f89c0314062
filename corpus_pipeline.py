"""Prepares a corpus for training: five stages, each of which works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm import jobs
from fundscope.llm.language import UNDETERMINED, fit_languages, predict_language
from fundscope.llm.mixing import mix
from fundscope.llm.phrase_index import contamination
from fundscope.llm.sharding import assign_shards
from fundscope.llm.shared import broadcast_if_small, stored, unused
from fundscope.llm.simhash import drop_near_duplicates
from fundscope.sources.tables import read_table

# Texts this strange for their likeliest language are in another one, which was not learned.
STRANGE = 2.0


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told: texts without letters, those that no learned language fits better
    than all others together, and those in a language that no labelled document is in, go."""
    vocabulary = jobs.tokenizer_file("piece_bpe_32k.model")
    learned = fit_languages(docs.select(F.col("doc_id").alias("id"), "text", "lang"), vocabulary)
    lang, score, strange = unused(docs, "lang_pred", "score", "strangeness")
    told = predict_language(docs, *learned, vocabulary, columns=(lang, score, strange))
    return told.where((F.col(lang) != UNDETERMINED) & (F.col(score) > 0.5) & (F.col(strange) < STRANGE)).drop(lang, score, strange)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs, width=3, distance=3)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    found = contamination(docs, read_table(spark, sf_dir, "benchmark"))
    hit, = unused(docs, "hit")
    gone = stored(found.where("contaminated").select(F.col("doc_id").alias(hit)).distinct(), "contaminated-ids")
    return docs.join(broadcast_if_small(gone), F.col("doc_id") == F.col(hit), "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The part of the documents, four fifths of all tokens, that comes closest to the target weights
    without repeating any."""
    levels = {"kind": jobs.source_kind(), "lang": F.col("lang"), "source": F.col("source")}
    return mix(docs, levels, jobs.TARGET_WEIGHTS, share=0.8)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its training shard."""
    return assign_shards(docs, jobs.TRAINING_SHARDS)


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over ``documents``; each stage's rows are written to the cluster's shared
    folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

"""Corpus jobs over an input folder: ``documents``, ``benchmark`` and ``embeddings`` tables.

Tokenizer files are looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.language import fit_languages, predict_language
from fundscope.llm.mixing import mix
from fundscope.llm.personal_data import KINDS, fit_tagger, personal_data
from fundscope.llm.phrase_index import contamination
from fundscope.llm.sentence_dedup import remove_repeats
from fundscope.llm.sharding import assign_shards
from fundscope.llm.simhash import simhash_groups
from fundscope.llm.token_count import token_count
from fundscope.llm.token_store import read_tokens, write_tokens
from fundscope.llm.vector_search import nearest
from fundscope.llm.whitening import steps_of, whiten
from fundscope.session import work_dir
from fundscope.sources.tables import read_table

TRAINING_SHARDS = [f"shard-{i:03d}" for i in range(256)]
CONTEXT_TOKENS = 2048
# The kind of text that each source delivers, and the weights of kinds, languages and sources.
SOURCE_KINDS = {"web": range(10), "books": range(10, 15), "forums": range(15, 20)}
TARGET_WEIGHTS = {("web",): 5.0, ("books",): 3.0, ("forums",): 2.0, ("web", "en"): 3.0, ("books", "en"): 2.0, ("web", "en", "src0"): 3.0}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the training shard it belongs to."""
    return assign_shards(read_table(spark, base_dir, "documents"), TRAINING_SHARDS)


def stored_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokenize all documents, store their ids and read them back: where each document starts in the
    corpus' token stream, its number of tokens and a checksum of its ids."""
    path = work_dir(spark, "token-store")
    write_tokens(read_table(spark, base_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_tokens(spark, path).select(F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                           F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint of each document, and the smallest id in its group of near-duplicates."""
    return simhash_groups(read_table(spark, base_dir, "documents"), width=3, distance=3)


def held_out(key: str) -> Column:
    """A quarter of all rows, by the checksum of their key: those that no language is learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs, vocabulary = read_table(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model")
    learned = fit_languages(docs.where(~held_out("doc_id")).select(F.col("doc_id").alias("id"), "text", "lang"), vocabulary)
    told = predict_language(docs.select("doc_id", "text"), *learned, vocabulary)
    return told.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "strangeness")


def source_kind(source: str = "source") -> Column:
    kind = F.create_map(*[F.lit(x) for k, numbers in SOURCE_KINDS.items() for n in numbers for x in (f"src{n}", k)])
    return F.coalesce(kind[F.col(source)], F.lit("other"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents chosen so that kinds of text, languages and sources meet their target weights in a
    training set as large as the corpus; sources that fall short are read up to four times."""
    docs = read_table(spark, base_dir, "documents").withColumn("kind", source_kind())
    levels = {c: F.col(c) for c in ("kind", "lang", "source")}
    return mix(docs, levels, TARGET_WEIGHTS, share=1.0, epochs=4, epoch_column="epoch").select("doc_id", *levels, "epoch")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a training context."""
    n = token_count(spark, "text", tokenizer_file("word_bpe_49k.json"))
    docs = read_table(spark, base_dir, "documents").withColumn("n_tokens", n)
    return docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "n_tokens",
                       (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages of ten words, and which items."""
    found = contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document already holds."""
    return remove_repeats(read_table(spark, base_dir, "documents")).select("doc_id", "text", "n_sentences", "n_removed")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one."""
    return nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's place along the 16 leading axes of the table, in standard deviations. ``deviation``
    is null where it exceeds a long."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", steps_of("embedding").alias("x"))
    return whiten(vectors).select("vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained", "identity_error")


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document: how many of each kind are written the usual way, a checksum of where
    those are, and where all are that were found."""
    docs = read_table(spark, base_dir, "documents")
    found = personal_data(docs, fit_tagger(docs)).withColumn("usual", F.filter("personal", lambda s: s["by_rule"]))

    def places(spans: str) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("usual", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(places("usual"), 256).alias("base_sha256"), places("personal").alias("spans"))

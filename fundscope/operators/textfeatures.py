"""Text features: pattern counts, word and capital counts, shared words, cleaning, stemming,
TF-IDF weights and binary n-gram bags.

Row-local features are plain column expressions. Corpus-level features (vocabularies, document
frequencies) are aggregations keyed by ``(text_column, term)``. What concerns one document, such as its
term counts and its norm, is computed in Arrow batches where its text lies, so neither texts nor their
tokens are shuffled. Vocabularies are top-N tables of a fixed size, which every task gets whole.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import cloudpickle

from fundscope.functions import porter
from fundscope.functions import text as tx
from fundscope.functions.porter import porter_stem

# Ship the stemmer and this module's helpers to Python workers by value, so executors need only PySpark installed.
cloudpickle.register_pickle_by_value(porter)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The 63 regular expressions counted in each lower-cased text, in their original order:
# single punctuation characters, a literal backslash-r, backslash-t and escaped quote, '...',
# and key words and phrases (including the misspelling 'instraction').
KEY_PATTERNS = [
    "!", r"\?", "@", "#", r"\$", "%", "&", r"\*", r"\(", r"\[", r"\{", r"\|", "-", "_", "=", r"\+",
    r"\.", ":", ";", ",", "/", r"\\r", r"\\t", r"\"", r"\.\.\.", "etc", "http",
    "military", "traditional", "charter", "head start", "magnet", "year-round", "alternative",
    "art", "book", "basics", "computer", "laptop", "tablet", "kit", "game", "seat",
    "food", "cloth", "hygiene", "instraction", "technolog", "lab", "equipment",
    "music", "instrument", "nook", "desk", "storage", "sport", "exercise", "trip", "visitor",
    "my students", "our students", "my class", "our class",
]

# Single ASCII punctuation characters dropped as whole tokens by text cleaning.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Extra words dropped by text cleaning besides the stop-word table.
EXTRA_DROP_WORDS = ["title", "come"]
# Words whose stems a task keeps in memory.
REMEMBERED_WORDS = 500_000

# A regular expression that stands for one fixed text: plain signs, and escaped ones that are no letters.
FIXED_TEXT = re.compile(r"(?:\\[^A-Za-z0-9]|[^\\.\[\](){}*+?^$|])+")


def pattern_matches(lowered: Column, patterns: list[str]) -> Column:
    """An array of how often each regular expression matches, non-overlapping and from left to right.

    Patterns that stand for one fixed text are counted in Arrow batches by Python's own text search, which
    takes a small part of the time of a regular expression; Spark counts the others.
    """
    fixed = {p: re.sub(r"\\(.)", r"\1", p) for p in patterns if FIXED_TEXT.fullmatch(p)}
    wanted = list(fixed.values())

    @F.pandas_udf("array<int>")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([[text.count(f) for f in wanted] for text in texts], dtype=object)

    found = count(lowered)
    if len(fixed) == len(patterns):
        return found
    place = {p: i for i, p in enumerate(fixed)}
    return F.array(*[F.get(found, F.lit(place[p])) if p in fixed else tx.pattern_count(lowered, p) for p in patterns])


def pattern_counts(texts: DataFrame, text_columns: list[str], patterns: list[str] = KEY_PATTERNS) -> DataFrame:
    """Long form ``(id, text_column, pattern, count)``: every pattern in every lower-cased text, zero counts
    included (missing text reads as '')."""
    long = long_texts(texts, {c: F.col(c) for c in text_columns})
    low = long.select("id", "text_column", F.lower(tx.empty_if_null("text")).alias("_low"))
    return low.select("id", "text_column", F.posexplode(pattern_matches(F.col("_low"), patterns)).alias("_i", "count")).select(
        "id", "text_column", F.get(F.array(*map(F.lit, patterns)), F.col("_i")).alias("pattern"), "count")


def word_and_upper_counts(texts: DataFrame, text_columns: list[str]) -> DataFrame:
    """``(id, text_column, n_words, n_upper)``: white-space word count and capital letter count."""
    arr = F.array(*[F.struct(F.lit(c).alias("text_column"),
                             tx.whitespace_word_count(c).alias("n_words"),
                             tx.upper_count(c).alias("n_upper")) for c in text_columns])
    return texts.select("id", F.explode(arr).alias("_t")).select("id", "_t.*")


def common_word_counts(texts: DataFrame, text_columns: list[str]) -> DataFrame:
    """``(id, text_a, text_b, common)`` for each unordered pair of texts, in list order."""
    sets = texts.select("id", *[tx.word_set(c).alias(f"_s_{c}") for c in text_columns])
    pairs = []
    for i, a in enumerate(text_columns):
        for b in text_columns[i + 1:]:
            pairs.append(F.struct(F.lit(a).alias("text_a"), F.lit(b).alias("text_b"),
                                  F.size(F.array_intersect(f"_s_{a}", f"_s_{b}")).cast("int").alias("common")))
    return sets.select("id", F.explode(F.array(*pairs)).alias("_p")).select("id", "_p.*")


def long_texts(df: DataFrame, texts: dict[str, Column]) -> DataFrame:
    """Long form ``(id, text_column, text)`` of named text expressions."""
    arr = F.array(*[F.struct(F.lit(n).alias("text_column"), e.cast("string").alias("text")) for n, e in texts.items()])
    return df.select("id", F.explode(arr).alias("_t")).select("id", "_t.text_column", "_t.text")


def sized_broadcast(df: DataFrame, max_bytes: int) -> DataFrame:
    """``df`` marked for broadcast when it takes at most ``max_bytes`` written as text; otherwise
    unchanged, so the join falls back to a shuffle join."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))) + 32)).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def _reassemble(docs: DataFrame, tokens: DataFrame, out: str) -> DataFrame:
    """Join per-document tokens ``(id, text_column, pos, token)`` back into one text per document
    in position order; documents without tokens give ''."""
    rebuilt = tokens.groupBy("id", "text_column").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "token"))), lambda s: s["token"]), " ")
        .alias(out))
    return docs.select("id", "text_column").join(rebuilt, ["id", "text_column"], "left").select(
        "id", "text_column", F.coalesce(out, F.lit("")).alias(out))


def clean_tokens(docs: DataFrame, stop_words: DataFrame, lexicon: DataFrame,
                 max_broadcast_bytes: int = tx.BROADCAST_BYTES) -> DataFrame:
    """``(id, text_column, clean_text)``: lower-case, split on the blank, drop empty tokens, stop
    words, single punctuation characters, 'title', 'come' and all-digit tokens, then replace each
    token by its lemma (unlisted tokens unchanged) and join with one blank.

    Texts are cleaned in Arrow batches where they lie, with both word tables sent to every executor. Tables
    larger than ``max_broadcast_bytes`` are joined to the texts' tokens instead.
    """
    stops = stop_words.select(F.col("word").alias("token")).where("token IS NOT NULL")
    # A token with several lemmas is replaced by all of them.
    lemmas = lexicon.where("token IS NOT NULL").groupBy("token").agg(
        F.array_join(F.array_sort(F.collect_list(F.coalesce("lemma", "token"))), " ").alias("lemma"))
    size = sum(df.agg(F.sum(tx.row_bytes(*df.columns))).first()[0] or 0 for df in (stops, lemmas))
    if size > max_broadcast_bytes:
        return _clean_by_joins(docs, stops, lemmas)
    dropped = {"", *ASCII_PUNCTUATION, *EXTRA_DROP_WORDS, *(r["token"] for r in stops.collect())}
    words = docs.sparkSession.sparkContext.broadcast((dropped, {r["token"]: r["lemma"] for r in lemmas.collect()}))

    @F.pandas_udf(T.StringType())
    def clean(texts: pd.Series) -> pd.Series:
        drop, lemma = words.value
        return texts.map(lambda text: " ".join([lemma.get(t, t) for t in text.split(" ") if t not in drop and not t.isdecimal()]))

    return docs.select("id", "text_column", clean(F.lower(tx.empty_if_null("text"))).alias("clean_text"))


def _clean_by_joins(docs: DataFrame, stops: DataFrame, lemmas: DataFrame) -> DataFrame:
    """``clean_tokens`` for word tables of any size: tokens are exploded with their positions, joined and put together again."""
    drop_fixed = F.array(*[F.lit(ch) for ch in ASCII_PUNCTUATION], *[F.lit(w) for w in EXTRA_DROP_WORDS])
    exploded = docs.select("id", "text_column",
                           F.posexplode(F.split(F.lower(F.col("text")), " ", -1)).alias("pos", "token"))
    kept = exploded.where((F.col("token") != "") & ~F.array_contains(drop_fixed, F.col("token"))
                          & ~F.col("token").rlike(r"^\p{Nd}+\z"))
    lem = kept.join(stops, "token", "left_anti").join(lemmas, "token", "left").select(
        "id", "text_column", "pos", F.coalesce("lemma", "token").alias("token"))
    return _reassemble(docs, lem, "clean_text")


@F.pandas_udf(T.StringType())
def _stemmed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    # Each task remembers the words it has met, up to a fixed number.
    stem = lru_cache(REMEMBERED_WORDS)(porter_stem)
    for texts in batches:
        yield texts.map(lambda tokens: " ".join(map(stem, tokens)))


def stemmed_texts(docs: DataFrame) -> DataFrame:
    """``(id, text_column, stem_text)``: split at non-word characters, drop empty pieces, lower-case
    and Porter-stem each token, join with one blank ('' for empty or missing text).

    Texts are split by Spark and stemmed in Arrow batches where they lie; no token is shuffled.
    """
    tokens = F.transform(tx.split_tokens("text"), F.lower)
    return docs.select("id", "text_column", _stemmed(tokens).alias("stem_text"))


def top_terms(stats: DataFrame, sizes: dict[str, int], score: str, term_col: str) -> DataFrame:
    """For each text column, the ``sizes[column]`` terms with the largest ``score``, ties by term
    ascending.

    Every task keeps the best terms of its part in a heap of that size, and only those meet in one task,
    so no vocabulary is sorted as a whole.
    """
    best = [stats.where(F.col("text_column") == c).orderBy(F.desc(score), term_col).limit(n) for c, n in sizes.items()]
    return reduce(DataFrame.unionByName, best)


def _counted_terms(lists: pa.ListArray, pairs: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """How often each row of ``lists`` holds each term: ``(row, code, count, terms)``, one entry for a row and term, with
    ``terms[code]`` the term. With ``pairs``, adjacent terms joined by one blank are terms too."""
    coded = pc.list_flatten(lists).dictionary_encode()
    row = pc.list_parent_indices(lists).to_numpy().astype(np.int64)
    code, terms = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary
    if pairs and len(code) > 1:
        n, inside = len(terms), row[1:] == row[:-1]
        found, pair = np.unique((code[:-1] * n + code[1:])[inside], return_inverse=True)
        joined = pc.binary_join_element_wise(terms.take(pa.array(found // n)), terms.take(pa.array(found % n)), " ")
        row, code = np.concatenate([row, row[1:][inside]]), np.concatenate([code, n + pair])
        terms = pa.concat_arrays([terms, joined])
    n = max(len(terms), 1)
    each, count = np.unique(row * n + code, return_counts=True)
    return each // n, each % n, count, terms


def _by_text_column(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for c in pc.unique(batch.column("text_column")).to_pylist():
        yield c, batch.filter(pc.equal(batch.column("text_column"), c))


def _vocabulary(split: DataFrame, sizes: dict[str, int], score: str, pairs: bool) -> dict[str, tuple[pa.Array, np.ndarray]]:
    """For each text column of ``split`` (text_column, terms) its ``sizes[column]`` terms with the largest ``score`` (``total``
    occurrences, or ``df``, the documents holding the term), and their ``df``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for c, part in _by_text_column(batch):
                _, code, n, terms = _counted_terms(part.column("terms"), pairs)
                total, df = np.bincount(code, n, len(terms)).astype(np.int64), np.bincount(code, minlength=len(terms))
                yield pa.RecordBatch.from_arrays([pa.array([c] * len(terms), pa.string()), terms, pa.array(total), pa.array(df, pa.int64())],
                                                 ["text_column", "term", "total", "df"])

    counts = split.select("text_column", "terms").mapInArrow(count, "text_column string, term string, total long, df long")
    stats = counts.groupBy("text_column", "term").agg(F.sum("total").alias("total"), F.sum("df").alias("df")).persist()
    try:
        best = top_terms(stats, sizes, score, "term").collect()
    finally:
        stats.unpersist()
    of = {c: [r for r in best if r["text_column"] == c] for c in sizes}
    return {c: (pa.array([r["term"] for r in rows], pa.string()), np.array([r["df"] for r in rows], dtype=float)) for c, rows in of.items()}


def _kept_terms(split: DataFrame, vocabulary: dict[str, tuple[pa.Array, np.ndarray]], pairs: bool, name: str, value: T.StructField,
                weigh: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``(id, text_column, <name>, <value>)`` for each document of ``split`` (id, text_column, terms) and each of its terms in the
    ``vocabulary``. ``weigh`` makes the values from the documents' numbers, the counts and the second part of the vocabulary."""
    schema = T.StructType([split.schema["id"], T.StructField("text_column", T.StringType()), T.StructField(name, T.StringType()), value])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for c, part in _by_text_column(batch):
                if c not in vocabulary:
                    continue
                known, given = vocabulary[c]
                row, code, n, terms = _counted_terms(part.column("terms"), pairs)
                place = pc.fill_null(pc.index_in(terms, value_set=known), -1).to_numpy(zero_copy_only=False)[code]
                row, n, place = row[place >= 0], n[place >= 0], place[place >= 0]
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(row)), pa.array([c] * len(row), pa.string()),
                                                  known.take(pa.array(place)), pa.array(weigh(row, n, given[place]))], schema.names)

    return split.mapInArrow(keep, schema)


def tfidf(docs: DataFrame, sizes: dict[str, int], terms: Callable[[str], Column] = tx.terms) -> DataFrame:
    """``(id, text_column, term, weight)`` of L2-normalised TF-IDF over the kept vocabulary, for ``docs`` of one row
    per id and text column.

    ``terms`` makes the array of terms of a text column; by default they are lower-cased runs of two or more
    word characters. The vocabulary of each column is
    the N terms with the largest total count (ties by term). weight = tf * (ln((1+n)/(1+df)) + 1),
    n the documents of the column, df the documents holding the term, divided by the document's
    L2 norm over kept terms. Only non-zero weights are returned.
    """
    split = docs.select("id", "text_column", terms("text").alias("terms"))
    n_docs = {r["text_column"]: r["count"] for r in docs.groupBy("text_column").count().collect()}
    idf = {c: (known, np.log((1.0 + n_docs.get(c, 0)) / (1.0 + df)) + 1.0) for c, (known, df) in _vocabulary(split, sizes, "total", False).items()}

    def weigh(row: np.ndarray, n: np.ndarray, given: np.ndarray) -> np.ndarray:
        w = n * given
        return w / np.sqrt(np.bincount(row, w * w))[row] if len(w) else w

    return _kept_terms(split, idf, False, "term", T.StructField("weight", T.DoubleType()), weigh)


def ngram_bag(stemmed: DataFrame, sizes: dict[str, int], terms: Callable[[str], Column] = tx.terms) -> DataFrame:
    """``(id, text_column, ngram, value=1)`` for the N n-grams (single terms and adjacent pairs joined by one blank) of
    each text column that occur in the most documents (ties by n-gram ascending), for ``stemmed`` texts of one row per
    id and text column. ``terms`` makes the array of terms of a text column."""
    split = stemmed.select("id", "text_column", terms("stem_text").alias("terms"))
    return _kept_terms(split, _vocabulary(split, sizes, "df", True), True, "ngram", T.StructField("value", T.IntegerType()),
                       lambda row, n, given: np.ones(len(row), dtype=np.int32))

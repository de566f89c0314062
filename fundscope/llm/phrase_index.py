"""Finds test passages in training documents through a positional inverted index.

The index holds postings (term, document, position) of the training words. Common words fill most
of a full index and tell little, so each phrase is looked up by its rarest terms, and only their
postings are stored, each with the words around it. A posting minus the term's offset in the phrase
is where the phrase would have to start; a start counts if the words around it are the
phrase's own and the lists of all its rare terms agree. Documents are only scanned, never shuffled.
The same postings answer proximity searches, where terms have to be near each other in any order.
All steps are DataFrame expressions.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.llm.shared import stored

# ASCII letters and digits, and every sign beyond ASCII, form words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Terms that are broadcast at once; with more, the documents are scanned again for each further block.
BLOCK_TERMS = 500_000
# Rare terms that have to agree on a phrase's start before its other words are read.
RARE_TERMS = 2


def words(text: str | Column) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    # lower() would also change letters beyond ASCII.
    low = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.filter(F.split(low, BETWEEN_WORDS), lambda w: w != "")


def phrases_of(items: DataFrame, length: int, key: str = "item_id", text: str = "text") -> DataFrame:
    """``(phrase, item, terms)``: every run of ``length`` consecutive words of every item, or all
    its words if it has fewer. Equal runs share the number ``phrase``."""
    w = words(text)
    runs = items.select(F.col(key).cast("string").alias("item"), w.alias("w")).where(F.size("w") > 0).select(
        "item", "w", F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1)))).alias("i"))
    return runs.select("item", F.slice("w", F.col("i"), length).alias("terms")).distinct().select(
        F.xxhash64(F.to_json("terms")).alias("phrase"), "item", "terms")


def tokens(docs: DataFrame) -> DataFrame:
    """``(doc, w, at, term)`` for every word of ``docs`` (doc, text), with all words of its text in
    ``w`` and positions from 0."""
    return docs.select("doc", words("text").alias("w")).select("doc", "w", F.posexplode("w").alias("at", "term"))


def in_blocks(wanted: DataFrame, use: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``use`` applied to blocks of ``wanted`` (term, ...) that are small enough to broadcast, as one."""
    wanted = stored(wanted, "wanted-terms")
    blocks = max(1, -(-wanted.count() // BLOCK_TERMS))
    block = F.pmod(F.xxhash64("term"), F.lit(blocks))
    return reduce(DataFrame.union, [use(F.broadcast(wanted.where(block == i))) for i in range(blocks)])


def rarest_terms(docs: DataFrame, phrases: DataFrame, per_phrase: int = RARE_TERMS) -> DataFrame:
    """``(phrase, term, offset)`` of the terms of each phrase that the training documents hold least
    often. Phrases with a term that no document holds are left out: they cannot occur."""
    terms = phrases.select("phrase", F.size("terms").alias("length"), F.posexplode("terms").alias("offset", "term")).distinct()
    counts = in_blocks(terms.select("term").distinct(), lambda block: tokens(docs).select("term").join(block, "term").groupBy("term").count())
    counts = stored(counts, "term-counts")
    known = terms.join(counts, "term")
    whole = F.count("*").over(Window.partitionBy("phrase")) == F.col("length")
    rank = F.row_number().over(Window.partitionBy("phrase").orderBy("count", "term", "offset"))
    return known.select("phrase", "term", "offset", whole.alias("whole"), rank.alias("rank")).where(
        F.col("whole") & (F.col("rank") <= per_phrase)).select("phrase", "term", "offset")


def build_postings(docs: DataFrame, places: DataFrame, reach: int) -> DataFrame:
    """The stored index: ``(term, doc, at, first, around)`` for the occurrences of the terms of
    ``places`` (term, left, right) between their neighbours, where a missing neighbour stands for any.
    ``around`` holds the words up to ``reach`` before and after, from position ``first`` on."""
    def find(block: DataFrame) -> DataFrame:
        every, at = tokens(docs), F.col("at")
        fits = [F.coalesce(block[side] == F.get("w", at + step), block[side].isNull()) for side, step in (("left", -1), ("right", 1))]
        first = F.greatest(at - reach, F.lit(0))
        return every.join(block, (every["term"] == block["term"]) & fits[0] & fits[1], "left_semi").select(
            "term", "doc", "at", first.alias("first"), F.slice("w", first + 1, at + reach + 1 - first).alias("around"))

    # Blocks are cut by term, so no occurrence comes twice.
    return stored(in_blocks(places.select("term", "left", "right").distinct(), find), "postings")


def rare_places(phrases: DataFrame, rare: DataFrame) -> DataFrame:
    """``(phrase, terms, term, offset, left, right)``: each rare term between its phrase's own words;
    ``left`` and ``right`` are null at the phrase's ends."""
    return rare.join(phrases.select("phrase", "terms").distinct(), "phrase").select(
        "phrase", "terms", "term", "offset", F.get("terms", F.col("offset") - 1).alias("left"), F.get("terms", F.col("offset") + 1).alias("right"))


def exact_matches(postings: DataFrame, places: DataFrame) -> DataFrame:
    """``(phrase, doc, start, length)`` of every occurrence of a phrase of ``rare_places``."""
    start = F.col("at") - F.col("offset")
    needed = places.groupBy("phrase").agg(F.count("*").alias("needed"))
    hits = postings.join(places, "term").where((start >= F.col("first")) & (F.slice("around", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.size("terms")) == F.col("terms")))
    agreed = hits.groupBy("phrase", "doc", start.alias("start"), F.size("terms").alias("length")).agg(F.count_distinct("offset").alias("agreed"))
    return agreed.join(needed, "phrase").where("agreed = needed").select("phrase", "doc", "start", "length")


def near_matches(postings: DataFrame, rare: DataFrame, within: int) -> DataFrame:
    """``(phrase, doc, at)``: documents that hold all rare terms of a phrase, in any order, at most
    ``within`` words after the first of them at ``at``."""
    needed = rare.groupBy("phrase").agg(F.count_distinct("term").alias("needed"))
    hits = postings.join(rare.select("phrase", "term").distinct(), "term")
    # Positions are cut into stretches; each hit also counts for the stretch before its own, so all
    # terms near a first one meet in that one's stretch.
    stretch = F.floor(F.col("at") / (within + 1))
    hits = hits.withColumn("stretch", F.explode(F.array(stretch, stretch - 1)))
    ahead = Window.partitionBy("phrase", "doc", "stretch").orderBy("at").rangeBetween(0, within)
    hits = hits.withColumn("terms", F.size(F.collect_set("term").over(ahead))).where(F.col("stretch") == stretch)
    return hits.join(needed, "phrase").where("terms = needed").select("phrase", "doc", "at").distinct()


def contamination(docs: DataFrame, items: DataFrame, length: int = 10, key: str = "doc_id", item_key: str = "item_id") -> DataFrame:
    """For every row of ``docs`` (with an integer key): ``n_words``, ``n_hit`` words inside an occurrence of a phrase of
    ``length`` words of any item, the sorted ``items`` those phrases belong to, and whether the
    document is ``contaminated``.

    Missing texts have no words. Rows with equal keys get the hits of all of them. Rows without a key
    cannot be told apart and are taken as one document; items without a key count as item ''.
    """
    own = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-1 << 63)).alias("doc"), F.col(key).alias("id"), "text")
    phrases = stored(phrases_of(items, length, item_key), "phrases")
    places = stored(rare_places(phrases, rarest_terms(own, phrases)), "rare-term-places")
    matches = stored(exact_matches(build_postings(own, places, length - 1), places), "phrase-matches")
    hits = matches.select("doc", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at")).distinct()
    hits = hits.groupBy("doc").agg(F.count("*").alias("n_hit"))
    held = matches.select("doc", "phrase").distinct().join(phrases.select("phrase", "item"), "phrase").groupBy("doc").agg(
        F.array_sort(F.collect_set(F.coalesce("item", F.lit("")))).alias("items"))
    found = stored(hits.join(held, "doc"), "contaminated-documents")
    return own.select("doc", "id", F.size(words("text")).cast("long").alias("n_words")).join(found, "doc", "left").select(
        F.col("id").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))

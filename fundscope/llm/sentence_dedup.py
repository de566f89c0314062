"""Removes passages that repeat across documents, by hashes of runs of consecutive sentences.

The shortest run of sentences that is long enough to count as a passage is hashed from every sentence
on and up to every sentence, so that the runs inside a passage reach both of its ends. A text too short
to hold any run is hashed as a whole. Runs that occur more than once anywhere are repeated; all their occurrences but the first
(by document key and position) are removed, sentence by sentence. The first occurrence stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.llm.shared import broadcast_if_small, send_package, stored, unused

# Ranges of capital letters: Latin, Greek and Cyrillic.
CAPITALS = "A-ZÀ-ÖØ-ÞΑ-ΫА-Я"
# A sentence ends after its end signs or at a line break and keeps the white space that follows. An unfinished
# one ends where the next word begins with a capital letter.
SENTENCE_END = re.compile(rf"[.!?]+\s+|[。！？]+\s*|\n\s*|(?<=[^\W\d_])[ \t]+(?=[{CAPITALS}][^\W\d_{CAPITALS}])")
# Letters of scripts that put no blanks between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")


def sentences_of(text: str) -> list[str]:
    """The sentences of a text; joined, they are the text."""
    ends = [m.end() for m in SENTENCE_END.finditer(text)]
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    return [text[b:e] for b, e in zip([0, *ends], ends, strict=False) if e > b]


def word_count(sentence: str, words: list[str]) -> int:
    """Words of a sentence. In scripts without blanks, two letters count as one."""
    return len(words) if sentence.isascii() else len(words) + len(UNSPACED.findall(sentence)) // 2


def runs(sentences: list[str], min_words: int) -> list[tuple[int, int, int]]:
    """``(first sentence, sentences, hash)`` of the shortest runs from each sentence on and up to each
    sentence that have at least ``min_words`` words in two or more sentences, or twice as many words in
    one; of the whole text if it has no such run. Case and white space do not count."""
    words = [(i, w, word_count(s, w)) for i, s in enumerate(sentences) if (w := s.lower().split())]
    if not words:
        return []
    before = np.concatenate([[0], np.cumsum([n for _, _, n in words])]).astype(np.int64)
    joined = [" ".join(w).encode("utf-8", "replace") for _, w, _ in words]
    ends = np.searchsorted(before, before[:-1] + min_words).tolist()
    begins = (np.searchsorted(before, before[1:] - min_words, side="right") - 1).tolist()
    found = set()
    for i, (begin, end) in enumerate(zip(begins, ends, strict=True)):
        alone = words[i][2] >= 2 * min_words
        found.add((i, end if alone else max(end, i + 2)))
        found.add((begin if alone else min(begin, i - 1), i + 1))
    found = {(b, e) for b, e in found if b >= 0 and e <= len(words)} or {(0, len(words))}
    return [(words[b][0], words[e - 1][0] + 1 - words[b][0], xxhash.xxh64_intdigest(b"\n".join(joined[b:e])) - (1 << 63))
            for b, e in sorted(found)]


def joined_runs(runs_of: DataFrame) -> DataFrame:
    """``(id, version, begin, end)``: the runs (id, version, at, length) of each text, with those that overlap
    or touch made one, so that a long passage takes a single row."""
    order = Window.partitionBy("id", "version").orderBy("at", "length")
    reached = F.max(F.col("at") + F.col("length")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = runs_of.withColumn("new", F.coalesce(F.col("at") > reached, F.lit(True)).cast("int"))
    return marked.withColumn("part", F.sum("new").over(order)).groupBy("id", "version", "part").agg(
        F.min("at").alias("begin"), F.max(F.col("at") + F.col("length")).alias("end"))


def remove_repeats(docs: DataFrame, min_words: int = 25, key: str = "doc_id", text: str = "text",
                   counts: tuple[str, str] = ("n_sentences", "n_removed")) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and two columns that count each text's
    sentences and the removed ones (they replace columns of those names).

    A later copy of a whole document becomes an empty text. Missing texts stay missing. Different texts that
    share a key are documents of their own; equal rows are one. Rows without a key keep their texts, and no
    other text loses anything for them.
    """
    send_package(docs.sparkSession)

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            found = [(i, v, *r) for i, v, t in zip(rows["id"], rows["version"], rows["text"], strict=True) for r in runs(sentences_of(t), min_words)]
            yield pd.DataFrame(found, columns=["id", "version", "at", "length", "hash"])

    source = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    spans = stored(source.mapInPandas(hashed, "id long, version long, at int, length int, hash long"), "sentence-runs")
    repeated = spans.groupBy("hash").agg(F.min(F.struct("id", "version", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = spans.join(stored(repeated.select("hash", "first"), "repeated-runs"), "hash").where(F.struct("id", "version", "at") != F.col("first"))
    own, version, gone = unused(docs, "own", "version", "gone")
    cuts = joined_runs(later).groupBy("id", "version").agg(F.concat_ws(" ", F.collect_list(F.concat_ws(":", "begin", "end"))).alias(gone))
    cuts = stored(cuts.withColumnsRenamed({"id": own, "version": version}), "passage-cuts")

    @F.pandas_udf("text string, sentences int, removed int")
    def cut(texts: pd.Series, spans_of: pd.Series) -> pd.DataFrame:
        result = []
        for t, marks in zip(texts, spans_of, strict=True):
            sentences = sentences_of(t) if t else []
            drop = np.zeros(len(sentences) + 1, bool)
            for mark in (marks or "").split():
                begin, end = map(int, mark.split(":"))
                drop[begin:end] = True
            kept = t if not drop.any() else "".join(s for s, d in zip(sentences, drop, strict=False) if not d)
            result.append((kept, len(sentences), int(drop[:-1].sum())))
        return pd.DataFrame(result, columns=["text", "sentences", "removed"])

    rows = docs.join(broadcast_if_small(cuts), (F.col(key) == F.col(own)) & (F.xxhash64(text) == F.col(version)), "left").withColumn(own, cut(F.col(text), F.col(gone)))
    return rows.withColumns({text: F.col(own)["text"], counts[0]: F.col(own)["sentences"], counts[1]: F.col(own)["removed"]}).drop(own, version, gone)

"""Benchmark passages, repeated passages, languages and the whole pipeline."""

import os
import random
import re
from collections import defaultdict
from decimal import Decimal

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

from fundscope.llm import jobs
from fundscope.llm import phrase_index as pi
from fundscope.llm.language import PieceModel, fit_languages, predict_language
from fundscope.llm.sentence_dedup import remove_repeats, sentences_of
from fundscope.sources.tables import read_table


def plain_words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def slow_contamination(docs, items, length):
    runs = defaultdict(set)
    for item, text in items:
        w = plain_words(text)
        for i in range(max(1, len(w) - length + 1) if w else 0):
            runs[tuple(w[i:i + length])].add("" if item is None else str(item))
    found = {}
    for doc, text in docs:
        w, hit, held = plain_words(text), set(), set()
        for n in {len(r) for r in runs}:
            for i in range(len(w) - n + 1):
                if own := runs.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    held |= own
        found[doc] = (len(w), len(hit), sorted(held))
    return found


def check_contamination(docs, items, length=10):
    rows = pi.contamination(docs, items, length).collect()
    expected = slow_contamination([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], length)
    assert len(rows) == docs.count()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == expected
    return sum(r.contaminated for r in rows)


@pytest.mark.parametrize("block", [500_000, 900])
def test_contamination(spark, documents, odd_documents, no_documents, monkeypatch, block):
    monkeypatch.setattr(pi, "BLOCK_TERMS", block)
    items = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "benchmark")
    assert check_contamination(documents, items) > 0
    # Made-up items: short, empty, missing, repeated, and made of one word again and again.
    odd = spark.createDataFrame([(1, "same words IN the same order"), (2, "again and again one long text again"), (2, "One"), (3, None),
                                 (4, "..."), (None, "two words"), (6, "the same the same"), (7, "Σͅ İ"), (1, "same words IN the same order")], "item_id long, text string")
    assert check_contamination(odd_documents.where("length(text) < 20000 or text is null"), odd, 3) > 3
    assert pi.contamination(odd_documents, odd.limit(0)).where("contaminated").count() == 0
    assert pi.contamination(no_documents, odd).count() == 0


def test_near_matches(spark):
    docs = spark.createDataFrame([(1, "red x green x x blue"), (2, "blue green red"), (3, "red x x x x x x x x green blue"), (4, "red blue")], "doc long, text string")
    rare = spark.createDataFrame([(9, "red", 0), (9, "green", 1), (9, "blue", 2)], "phrase long, term string, offset int")
    anywhere = rare.withColumns({"left": F.lit(None).cast("string"), "right": F.lit(None).cast("string")})
    found = pi.near_matches(pi.build_postings(docs, anywhere, reach=1), rare, within=5).collect()
    assert {(r.doc, r.at) for r in found} == {(1, 0), (2, 0)}


def test_repeated_passages(spark, odd_documents, no_documents):
    passage = "The first sentence of a passage has ten words here. The second one is somewhat longer and has twelve words. A third ends it with eight more words. "
    texts = ["Own start of one. " + passage + "Own end of one.", "Another own start. " + passage + "Another own end.", "Short. Short. Short.", "Short. Short. Short.", passage]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, own int")
    found = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert [found[i].text for i in range(5)] == [texts[0], "Another own start. Another own end.", texts[2], "", ""]
    assert [found[i].n_removed for i in range(5)] == [0, 3, 0, 3, 3] and found[1].n_sentences == 5
    odd = remove_repeats(odd_documents)
    assert odd.columns == [*odd_documents.columns, "n_sentences", "n_removed"] and odd.count() == odd_documents.count()
    before = {r.doc_id: r.text for r in odd_documents.collect()}
    assert all(r.text == before[r.doc_id] for r in odd.where("n_removed = 0").collect())
    assert remove_repeats(no_documents).count() == 0


def test_repeated_passages_go_to_their_last_sentence(spark):
    def sentence(name, n):
        return " ".join(f"{name}{i}" for i in range(n)) + ". "

    passage = sentence("a", 30) + sentence("b", 12) + sentence("c", 12)
    short, single = "Only four words here.", sentence("d", 40)
    texts = [sentence("e", 9) + passage + sentence("f", 9), sentence("g", 9) + passage + sentence("h", 9), short, short, single, single,
             sentence("i", 30) + short, sentence("j", 30) + single]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in remove_repeats(docs).collect()}
    # Short texts go as copies of whole documents only, not where they are a part of another text.
    assert [found[i] for i in range(8)] == [texts[0], sentence("g", 9) + sentence("h", 9), short, "", single, "", texts[6], texts[7]]


@pytest.mark.parametrize("text", ["", "a", "One. Two? Three!\nFour", "...", "\n\n", "3.14 is one. v1.2", "no end", " . a . "])
def test_sentences_keep_every_sign(text):
    assert "".join(sentences_of(text)) == text


def slow_removal(docs, least):
    """The texts left when each run of sentences that an earlier place holds too is removed, for every run."""
    def words(s):
        return " ".join(s.lower().split())

    split, seen, found = {k: sentences_of(t) for k, t in docs}, defaultdict(list), {}
    for k, own in split.items():
        full = [i for i, s in enumerate(own) if words(s)]
        spans = [(full[i], full[j]) for i in range(len(full)) for j in range(i, len(full))
                 if sum(len(own[x].split()) for x in range(full[i], full[j] + 1)) >= (least if j > i else 2 * least)]
        for begin, end in spans or ([(full[0], full[-1])] if full else []):
            seen["\n".join(words(own[x]) for x in range(begin, end + 1) if words(own[x]))].append((k, begin, end))
    gone = {(k, x) for places in seen.values() for k, begin, end in sorted(places)[1:] for x in range(begin, end + 1)}
    return {k: "".join(s for x, s in enumerate(own) if (k, x) not in gone) for k, own in split.items()}


def test_removal_of_all_runs(spark):
    chance = random.Random(4)
    sentences = [" ".join(chance.choice("abcdefgh") for _ in range(chance.randint(1, 14))) + chance.choice([". ", "! ", ".\n"]) for _ in range(12)]
    docs = [(i, "".join(chance.choice(sentences) for _ in range(chance.randint(0, 9)))) for i in range(300)]
    found = {r.doc_id: r.text for r in remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"), min_words=6).collect()}
    assert found == slow_removal(docs, 6) and sum(len(found[i]) < len(t) for i, t in docs) > 100


def test_repeats_after_unfinished_sentences_and_without_blanks(spark):
    passage = "The first half of it has thirty words" + " and more" * 12 + ". The second half has as many" + " or more" * 12 + "."
    chinese = "".join(chr(0x4E00 + i * 7 % 5000) + "。" * (i % 20 == 19) for i in range(2000))
    texts = [passage, "some words without an end " + passage, chinese, "另外的话。" + chinese]
    found = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in found] == [passage, "some words without an end ", chinese, "另外的话。"]


def test_texts_that_share_a_key_are_cut_apart(spark):
    passage, own = "A repeated passage has" + " many words" * 12 + ". And it goes on. ", "Words of its own" + " that stay" * 15 + ". So do these. "
    docs = spark.createDataFrame([(1, passage), (5, passage + "Short end."), (5, own)], "doc_id long, text string")
    assert {r.text for r in remove_repeats(docs).collect()} == {passage, "Short end.", own}


def all_cuts(word, probability):
    """Probability of a word, summed over every way to cut it."""
    return 1.0 if not word else sum(p * all_cuts(word[len(s):], probability) for s, p in probability.items() if word.startswith(s))


def test_word_probability_sums_all_cuts():
    pieces = {"a": .2, "b": .1, "ab": .3, "ba": .15, "aba": .25}
    model = PieceModel([*pieces], np.array([[p] for p in pieces.values()]))
    batch = ["a", "ab", "abab", "babaab"]
    ends = model.forward(batch, model.cuts(batch))[range(4), [len(w) for w in batch], 0]
    assert np.allclose(ends, [all_cuts(w, pieces) for w in batch])
    # "ab" is cut as ab (0.3) or a, b (0.02).
    assert np.allclose(model.expected(["ab"], np.array([32]), 0), [2, 2, 30, 0, 0])


def test_long_words_are_scored_whole():
    chance, pieces = random.Random(5), {"a": .2, "b": .1, "ab": .3, "ba": .15, "aba": .25}
    model = PieceModel([*pieces], np.array([[p, p / 2] for p in pieces.values()]))
    batch = ["".join(chance.choice("abc") for _ in range(n)) for n in (1, 15, 16, 17, 33, 70, 700, 5000)]
    for word, found in zip(batch, model.log_probability(batch), strict=True):
        for column, share in enumerate((1, 2)):
            ahead = [Decimal(1)]
            for end in range(1, len(word) + 1):
                ends = [(s, Decimal(p) / share) for s, p in pieces.items() if word.endswith(s, 0, end)]
                ahead.append(sum(ahead[end - len(s)] * p for s, p in ends) if word[end - 1] != "c" else ahead[-1] * Decimal(1e-9))
            assert np.isclose(found[column], float(ahead[-1].ln()))
    score, letters = model.score([" ".join(batch)])
    assert np.allclose(score, model.log_probability(batch).sum(axis=0)) and letters == sum(map(len, batch))


def test_languages(spark, documents, odd_documents, no_documents):
    found = jobs.document_languages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).join(documents.select("doc_id", "lang"), "doc_id")
    held = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert held[0] > 0.97 and 0 <= held[1] <= held[2] <= 1
    vocabulary = jobs.tokenizer_file("piece_bpe_32k.model")
    learned = fit_languages(odd_documents.select(F.col("doc_id").alias("id"), "text", "lang"), vocabulary)
    odd = predict_language(odd_documents, *learned, vocabulary).collect()
    assert len(odd) == odd_documents.count() and learned[0] == ["en", "fr"]
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) for r in odd)
    nothing = fit_languages(no_documents.select(F.col("doc_id").alias("id"), "text", "lang"), vocabulary)
    assert {r.lang_pred for r in predict_language(odd_documents, *nothing, vocabulary).collect()} == {"und"}


def test_texts_in_a_language_not_learned_go(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = read_table(spark, base, "documents")
    everything = corpus_pipeline.known_language(spark, docs, base)
    assert everything.count() >= docs.where("text rlike '[a-zA-Z]'").count() * 0.999
    # Texts of one language stay in the table but lose their label.
    unknown = docs.withColumn("lang", F.when(F.col("lang") != "de", F.col("lang")))
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, unknown, base).select("doc_id").collect()}
    german = {r.doc_id for r in docs.where("lang = 'de'").select("doc_id").collect()}
    others = {r.doc_id for r in docs.where("lang != 'de' and text rlike '[a-zA-Z]'").select("doc_id").collect()}
    assert len(kept & german) < 0.05 * len(german) and len(kept & others) >= 0.998 * len(others)


def test_pipeline(spark, documents, odd_documents, no_documents):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    result = corpus_pipeline.run(spark, base)
    assert result.columns == [*documents.columns, "shard"]
    assert 0 < result.count() < documents.count()
    for docs in (odd_documents, no_documents):
        for _, stage in corpus_pipeline.STAGES:
            kept = stage(spark, docs, base)
            assert kept.columns[:len(docs.columns)] == docs.columns and kept.count() <= docs.count()

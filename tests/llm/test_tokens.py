"""Token counts and stored token ids against the tokenizers library."""

import os
import random
import unicodedata

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundscope.llm import token_count as tc
from fundscope.llm.token_store import WordEncoder, read_tokens, write_tokens

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(WORDS)


def library_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def transducer():
    return tc.Transducer(WORDS)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from("abehinorstTH'' \n.,!19éÉßΣ日́ <|>"), max_size=60), min_size=1, max_size=8))
def test_transducer_counts_like_the_library(transducer, texts):
    assert transducer.count(texts).tolist() == [len(library_ids(t)) for t in texts]


@settings(max_examples=100, deadline=None)
@given(st.text(st.sampled_from("abehinorstTH'' \n.,!19éÉßΣ日́ <|>"), max_size=80))
def test_word_encoder_gives_the_library_ids(text):
    encoder = WordEncoder(WORDS, 2)
    assert encoder.by_word and encoder.plain.fullmatch("word.") and np.frombuffer(encoder.encode(text), "<u2").tolist() == library_ids(text)


def test_every_letter_gives_the_library_ids():
    """Alone, inside of a word and before a sign: letters that become a letter and a mark are split there."""
    encoder = WordEncoder(WORDS, 2)
    letters = [chr(c) for c in range(0x30000) if unicodedata.category(chr(c))[0] in "LM"]
    words = [w for c in letters for w in (c, f"a{c}b", f"x{c},")] + ["হয়", "সময়", "सड़क", "बड़"]
    for i in range(0, len(words), 50_000):
        found = LIBRARY.encode_batch(words[i:i + 50_000], add_special_tokens=False)
        assert [w for w, x in zip(words[i:], found, strict=False) if encoder.encode(w) != np.array(x.ids, "<u2").tobytes()] == []


def test_tokenizer_whose_tokens_cross_blanks_encodes_whole_texts(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    text = "Some words,  apart \n and so on."
    assert np.frombuffer(WordEncoder(path, 4).encode(text), "<u4").tolist() == Tokenizer.from_file(path).encode(text).ids


@pytest.mark.parametrize("letters", ["x", "ab", "hello", "the", "abcdefghijklmnopqrstuvwxyz"])
def test_long_texts_without_blanks(transducer, letters):
    chance = random.Random(len(letters))
    texts = ["".join(chance.choice(letters) for _ in range(n)) for n in (100_000, 700, 1, 40_000)] + [letters * 30_000, "so " + letters * 9000 + " on"]
    assert transducer.count(texts).tolist() == [len(library_ids(t)) for t in texts]


def test_states_are_rebuilt_and_long_texts_cut(transducer, documents, monkeypatch):
    monkeypatch.setattr(tc, "MAX_STATES", 500)
    monkeypatch.setattr(tc, "BATCH_CHARS", 3000)
    texts = [r.text for r in documents.select("text").collect()]
    assert transducer.count(texts).tolist() == [len(library_ids(t)) for t in texts]


def test_count_column(spark, odd_documents, no_documents):
    rows = odd_documents.select("text", tc.token_count(spark, "text", WORDS).alias("n")).collect()
    assert [r.n for r in rows] == [len(library_ids(r.text)) for r in rows]
    assert no_documents.select(tc.token_count(spark, "text", WORDS)).count() == 0


def test_store_round_trip(spark, odd_documents, documents, tmp_path):
    for name, docs in (("odd", odd_documents), ("all", documents)):
        path = str(tmp_path / name)
        write_tokens(docs, path, WORDS, end_id=2)
        found = sorted(read_tokens(spark, path).collect(), key=lambda r: r.start)
        expected = sorted(((r.doc_id, [*library_ids(r.text), 2]) for r in docs.collect()), key=lambda x: (x[0] is not None, x[0] or 0))
        got = [(r.id, np.frombuffer(r.ids, "<u4").tolist()) for r in found]
        assert [i for i, _ in got] == [i for i, _ in expected]
        assert sorted(map(str, got)) == sorted(map(str, expected))
        assert [r.start for r in found] == np.cumsum([0, *[len(x) for _, x in got]])[:-1].tolist()


def test_single_documents_are_read_alone(spark, documents, tmp_path):
    path = str(tmp_path / "store")
    write_tokens(documents, path, WORDS, end_id=2)
    found = {r.id: np.frombuffer(r.ids, "<u4").tolist() for r in read_tokens(spark, path, keys=[7, 190, 10_000]).collect()}
    texts = {r.doc_id: r.text for r in documents.where("doc_id in (7, 190)").collect()}
    assert found == {i: [*library_ids(t), 2] for i, t in texts.items()}


def test_store_without_documents(spark, no_documents, tmp_path):
    write_tokens(no_documents, str(tmp_path / "none"), WORDS, end_id=2)
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_large_ids_beside_missing_ones(spark, tmp_path):
    ids = [2 ** 53 + 1, None, 2 ** 63 - 1, None, -2 ** 63, 0]
    write_tokens(spark.createDataFrame([(i, "text") for i in ids], "doc_id long, text string"), str(tmp_path / "large"), WORDS, end_id=2)
    found = sorted(read_tokens(spark, str(tmp_path / "large")).collect(), key=lambda r: r.start)
    assert [r.id for r in found] == [None, None, *sorted(i for i in ids if i is not None)]

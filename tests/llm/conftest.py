import os

import pytest

from fundscope.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slot string, id long, bits string, hit int"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Rows made up for the tests: missing values in every column, empty and very long texts, repeated
    rows, signs of many scripts, and columns named like the operators' own."""
    long = "One long text, again and again. " * 20_000
    texts = [None, "", " \n\t ", "One", "Two words", "the SAME words in the same order, always!", "the same words in the same order, always!",
             "the same words in the same order, always!", long, "x" * 50_000, "don't we'll 's 's! '", "É è ΑΣ Σͅ İ ß", "日本語 テキスト 😀😀",
             "<|endoftext|>x<|startoftext|>", "12345 1/2 ½ áb", "² ½ ①", "a\x00b\x1fc\x85d e​f", "Une phrase courte. Et une autre. Fin"]
    rows = [(i, t, ["en", "fr", None][i % 3], ["src0", None][i % 5 == 4], len(t or ""), "s", -i, "b", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], rows[0], (None, "no id here", None, None, None, None, None, None, None)], SCHEMA).cache()


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def documents(spark):
    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents")


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]

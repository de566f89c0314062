"""Stores the token ids of a corpus compactly, with fast access to single documents.

A store is a folder of Parquet tables. ``blocks`` holds the documents in ascending key order, about
a megabyte of them per row: each document's ids are compressed on their own, and the row's arrays
say where in the payload each document lies and where it starts in the corpus' token stream.
Ids of small vocabularies take two bytes, and all documents are compressed with one zstandard
dictionary, trained on a sample, so that short documents compress well too. ``dictionary`` holds
that dictionary under a hash which every block repeats; ``parts`` holds the number of tokens before
each part of the key range.
"""

from __future__ import annotations

import hashlib
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from operator import or_

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundscope.llm.shared import send_package
from fundscope.llm.token_count import byte_symbols

# Documents whose ids train the compression dictionary, and how many bytes of each.
SAMPLE_DOCS, SAMPLE_BYTES = 1000, 4096
DICTIONARY_BYTES = 65536
BLOCK_BYTES = 1 << 20
# Words whose ids a Python worker remembers.
KNOWN_WORDS = 600_000
# Letters, and ASCII signs after them (an apostrophe may begin a contraction).
WORD_AND_SIGNS = regex.compile(r"(\p{L}+)([!-&(-/:-@\[-`{-~]*)")
LETTERS = regex.compile(r"\p{L}+")

BLOCKS = ("part int, first_id long, last_id long, dictionary string, width int, n_tokens long, "
          "ids array<long>, starts array<long>, offsets array<int>, payload binary")


class WordEncoder:
    """Encodes texts with the tokenizers library, each distinct word once, as little-endian unsigned
    integers of ``width`` bytes.

    Words between blanks or line breaks can be encoded apart if the tokenizer never lets a token
    cross them; otherwise whole texts are encoded.
    """

    def __init__(self, path: str, width: int):
        self.library, self.kind = Tokenizer.from_file(path), f"<u{width}"
        self.known: dict[str, bytes] = {}
        self.letters: dict[str, bytes] = {}
        # Byte-level models read each byte as a printable character.
        self.visible = {b: c for c, b in byte_symbols().items()}
        trial = ["Some", "words,", "Élan", "12", "apart!?", "It's", "wäre."]
        self.by_word = self._encode(" \n".join(trial)) == b"".join(map(self._encode, trial)) == self._encode(" ".join(trial))
        # Letters with signs after them go straight to the model if it then gives the same ids.
        self.plain = WORD_AND_SIGNS
        if not self.by_word or any(self._word(w) != self._encode(w) for w in trial):
            self.plain = regex.compile(r"(?!)")

    def _ids(self, ids: Iterable[int]) -> bytes:
        return np.fromiter(ids, self.kind).tobytes()

    def _encode(self, text: str) -> bytes:
        return self._ids(self.library.encode(text, add_special_tokens=False).ids)

    def _piece(self, piece: str) -> bytes:
        found = self.letters.get(piece)
        if found is None:
            shown = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.visible)
            found = self.letters[piece] = self._ids([t.id for t in self.library.model.tokenize(shown)])
        return found

    def _word(self, word: str) -> bytes:
        match = self.plain.fullmatch(word)
        if not match:
            return self._encode(word)
        letters, signs = match.groups()
        if letters.isascii():
            letters = letters.lower()
        else:
            letters = unicodedata.normalize("NFC", letters).replace("Σ", "σ").lower()
            # Some letters become a letter and a mark in either step, and the library splits words at marks.
            if not LETTERS.fullmatch(letters):
                return self._encode(word)
        return self._piece(letters) + self._piece(signs) if signs else self._piece(letters)

    def encode(self, text: str) -> bytes:
        if not self.by_word or "<|" in text:
            return self._encode(text)
        words = text.replace("\n", " ").split(" ")
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            self.letters.clear()
            new = set(words)
        for word in new:
            self.known[word] = self._word(word)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(1)
def word_encoder(path: str, width: int) -> WordEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return WordEncoder(path, width)


def with_missing(ids: pd.Series, missing: pd.Series) -> pd.Series:
    """Integers of which some are missing. Pandas would otherwise turn all into floating-point numbers,
    which cannot hold large ones."""
    return ids.astype("Int64").mask(missing)


def encoded(texts: pd.Series, tokenizer: str, end_id: int, width: int) -> list[bytes]:
    """Each text's ids and ``end_id``."""
    encode, end = word_encoder(tokenizer, width).encode, end_id.to_bytes(width, "little")
    return [encode(text) + end for text in texts.fillna("")]


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int, width: int) -> bytes:
    """A dictionary trained on the first ids of about ``SAMPLE_DOCS`` documents, chosen by the hash
    of their key; empty if there is too little text to train on."""
    part = 1_000_000 * SAMPLE_DOCS // max(docs.count(), SAMPLE_DOCS)

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series([x[:SAMPLE_BYTES] for x in encoded(texts, tokenizer, end_id, width)])

    # No text needs more characters than this for its first ids.
    some = docs.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) <= part).select(ids(F.substring("text", 1, 16 * SAMPLE_BYTES)).alias("ids"))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(r.ids) for r in some.collect()]).as_bytes()
    except zstandard.ZstdError:
        return b""


def pack(frames: Iterator[pd.DataFrame], dictionary: str, width: int) -> Iterator[pd.DataFrame]:
    """Blocks from compressed documents that come in order. Starts count from the part's begin."""
    held, size, part, start = [], 0, None, 0

    def block() -> pd.DataFrame:
        ids, counts, data = zip(*held, strict=True)
        real = [i for i in ids if i is not None]
        return pd.DataFrame([[part, min(real, default=None), max(real, default=None), dictionary, width, sum(counts), ids,
                              np.cumsum([start, *counts[:-1]]), np.cumsum([0, *map(len, data)]), b"".join(data)]],
                            columns=[c.split()[0] for c in BLOCKS.split(", ")])

    for rows in frames:
        for next_part, i, missing, n, data in zip(rows["part"], rows["id"], rows["missing"], rows["n"], rows["data"], strict=True):
            if held and (next_part != part or size >= BLOCK_BYTES):
                yield block()
                start = start + sum(n for _, n, _ in held) if next_part == part else 0
                held, size = [], 0
            part = next_part
            held.append((None if missing else int(i), n, data))
            size += len(data)
    if held:
        yield block()


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text of ``docs`` (null: empty), append ``end_id``, and store the ids at the new
    folder ``path`` in ascending order of the integer column ``key``.

    Rows without a key come first. Rows with equal keys are all stored, in the order of their
    compressed bytes. Only compressed ids are shuffled.
    """
    spark = docs.sparkSession
    send_package(spark)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    width = 2 if max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    dictionary = train_dictionary(docs, tokenizer, end_id, width)
    name = hashlib.sha256(dictionary).hexdigest()
    shared = spark.sparkContext.broadcast(dictionary)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.approxQuantile("id", [i / parts for i in range(1, parts)], 0.1 / parts))) if parts > 1 else []

    def compress(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = compressor(shared.value)
        for rows in frames:
            ids = encoded(rows["text"], tokenizer, end_id, width)
            part = np.where(rows["missing"], 0, np.searchsorted(bounds, rows["id"]))
            yield pd.DataFrame({"part": part, "id": rows["id"], "missing": rows["missing"], "n": [len(x) // width for x in ids],
                                "data": [packer.compress(x) for x in ids]})

    rows = docs.select(F.coalesce("id", F.lit(0)).alias("id"), F.col("id").isNull().alias("missing"), "text").mapInPandas(
        compress, "part int, id long, missing boolean, n long, data binary")
    rows = rows.repartitionById(len(bounds) + 1, "part").sortWithinPartitions("part", F.desc("missing"), "id", "data")
    rows.mapInPandas(lambda frames: pack(frames, name, width), BLOCKS).write.parquet(os.path.join(path, "blocks"))
    spark.createDataFrame([(name, bytearray(dictionary))], "hash string, dictionary binary").write.parquet(os.path.join(path, "dictionary"))
    totals = spark.read.parquet(os.path.join(path, "blocks")).groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # a row for each part
    totals.select("part", F.coalesce(before, F.lit(0)).alias("tokens_before")).write.parquet(os.path.join(path, "parts"))


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def read_tokens(spark: SparkSession, path: str, keys: list[int] | None = None) -> DataFrame:
    """``(id, start, ids)`` of every stored document, or of those with the given keys: where it
    starts in the corpus' token stream, and its ids as little-endian unsigned 32-bit integers.

    For given keys only the blocks that span them are read, and only their documents decompressed.
    """
    blocks = spark.read.parquet(os.path.join(path, "blocks"))
    found = spark.read.parquet(os.path.join(path, "dictionary")).first()
    shared = spark.sparkContext.broadcast((found["hash"], bytes(found["dictionary"])))
    if keys is not None:
        blocks = blocks.where(reduce(or_, [(F.col("first_id") <= k) & (F.col("last_id") >= k) for k in keys], F.lit(False)))

    def expand(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, data = shared.value
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data) if data else None)
        for rows in frames:
            if (rows["dictionary"] != name).any():
                raise ValueError("a block was compressed with another dictionary")
            ids = [np.frombuffer(reader.decompress(x), f"<u{w}").astype("<u4").tobytes() for x, w in zip(rows["frame"], rows["width"], strict=True)]
            yield pd.DataFrame({"id": with_missing(rows["id"], rows["missing"]), "start": rows["start"], "ids": ids})

    docs = blocks.join(spark.read.parquet(os.path.join(path, "parts")), "part").select(
        "tokens_before", "starts", "offsets", "payload", "width", "dictionary", F.posexplode("ids").alias("i", "id"))
    if keys is not None:
        docs = docs.where(F.col("id").isin(keys))
    begin, end = F.get("offsets", F.col("i")), F.get("offsets", F.col("i") + 1)
    docs = docs.select(F.coalesce("id", F.lit(0)).alias("id"), F.col("id").isNull().alias("missing"), (F.col("tokens_before") + F.get("starts", F.col("i"))).alias("start"), "width", "dictionary",
                       F.substring("payload", begin + 1, end - begin).alias("frame"))
    return docs.mapInPandas(expand, "id long, start long, ids binary")

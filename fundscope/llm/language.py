"""Tells the language of a text from how likely its words are as sequences of vocabulary pieces.

The pieces come from a public tokenizer's vocabulary; each language has its own probability for every
piece, learned from labelled texts. A word can be cut into pieces in many ways, and its probability is
the sum over all of them, which a forward pass over the word's letters gives without listing them.
The same pass and its reverse give the expected use of each piece, from which the probabilities are
fitted in a few rounds of expectation maximisation.

Some learned language always fits a text best, even if the text is in none of them. Its letters are then far less
likely than those of the language's own texts, which the strangeness of a text tells.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fundscope.llm.shared import send_package, stored

WORD = re.compile(r"[^\W\d_]+")
# The probabilities are learned from longer words in parts of this length. Scores take them whole.
MAX_LETTERS = 32
# Letters after which the probabilities in a pass are scaled, as those of long words are too small for a number.
SCALED_AFTER = 16
# Labelled texts per language that the probabilities are fitted on, chosen by the hash of their key.
SAMPLE_DOCS = 500
ROUNDS = 4
UNDETERMINED = "und"
# Probability of a letter that is no piece, in every language.
UNKNOWN = 1e-9
KNOWN_WORDS = 500_000
# Words that are scored at once, and words of texts that wait for it.
BATCH_WORDS = 10_000
WAITING_WORDS = 1_000_000
# Letters of a language's usual kind that a text is taken to hold besides its own, as a few letters tell little.
USUAL_LETTERS = 10
# Of a Unicode code point.
LETTER_BITS = 21


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def short_words(text: str) -> list[str]:
    """The words of a text, longer ones in parts."""
    found = words(text)
    if max(map(len, found), default=0) > MAX_LETTERS:
        return [w[i:i + MAX_LETTERS] for w in found for i in range(0, len(w), MAX_LETTERS)]
    return found


def letter_pieces(vocabulary: str) -> list[str]:
    """The pieces of a sentencepiece vocabulary file that consist of letters, in lower case."""
    model = SentencePieceProcessor(model_file=vocabulary)
    pieces = {model.id_to_piece(i).removeprefix("▁").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if WORD.fullmatch(p))


class PieceModel:
    """Piece probabilities (pieces x languages) and the passes over words that use them.

    The pieces form a tree of letters, which many words walk down at once.
    """

    def __init__(self, pieces: list[str], probability: np.ndarray):
        edges, piece_at = {}, [-1]
        for i, piece in enumerate(pieces):
            node = 0
            for letter in piece:
                node = edges.setdefault(node << LETTER_BITS | ord(letter), len(piece_at))
                if node == len(piece_at):
                    piece_at.append(-1)
            piece_at[node] = i
        self.edges = np.array([*sorted(edges), np.iinfo(np.int64).max], np.int64)
        self.below = np.array([*map(edges.get, self.edges[:-1].tolist()), 0], np.int64)
        self.piece_at = np.array(piece_at, np.int64)
        self.probability = np.vstack([probability, np.full((1, probability.shape[1]), UNKNOWN)])
        self.longest = max(map(len, pieces), default=1)
        self.known: dict[str, int] = {}
        # The log probability of each known word in every language, and its letters.
        self.scores = np.empty((0, probability.shape[1] + 1))

    def cuts(self, batch: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Every piece in every word, as (begin, end, words, their pieces), ordered by begin."""
        width = max(map(len, batch))
        letters = np.array(batch, f"U{width}").view(np.uint32).reshape(-1, width).astype(np.int64)
        for begin in range(width):
            word = np.flatnonzero(letters[:, begin])
            node = np.zeros(len(word), np.int64)
            for end in range(begin + 1, width + 1):
                if not len(word):
                    break
                edge = node << LETTER_BITS | letters[word, end - 1]
                at = np.searchsorted(self.edges, edge)
                inside = self.edges[at] == edge
                piece = np.where(inside, self.piece_at[self.below[at]], -1)
                if end == begin + 1:
                    yield begin, end, word, np.where(piece < 0, len(self.probability) - 1, piece)
                else:
                    yield begin, end, word[piece >= 0], piece[piece >= 0]
                word, node = word[inside], self.below[at[inside]]

    def forward(self, batch: list[str], cuts: Iterable[tuple[int, int, np.ndarray, np.ndarray]],
                languages: slice | list[int] = slice(None)) -> np.ndarray:
        """Probability of each word's first n letters, summed over all ways to cut them."""
        probability = self.probability[:, languages]
        ahead = np.zeros((len(batch), max(map(len, batch)) + 1, probability.shape[1]))
        ahead[:, 0] = 1
        for begin, end, word, piece in cuts:
            ahead[word, end] += ahead[word, begin] * probability[piece]
        return ahead

    def log_probability(self, batch: list[str]) -> np.ndarray:
        """Log probability of each word, however long, per language, summed over all ways to cut it."""
        size, scale, scaled = np.array([len(w) for w in batch]), np.zeros((len(batch), self.probability.shape[1])), 0
        ahead = np.zeros((len(batch), size.max() + 1, self.probability.shape[1]))
        ahead[:, 0] = 1
        for begin, end, word, piece in self.cuts(batch):
            if begin >= scaled + SCALED_AFTER:
                # Pieces that begin earlier reach no further than the longest one.
                going, scaled = np.flatnonzero(size > begin), begin
                factor = ahead[going, begin]
                ahead[going, begin:begin + self.longest] /= factor[:, None]
                scale[going] += np.log(factor)
            ahead[word, end] += ahead[word, begin] * self.probability[piece]
        return np.log(ahead[np.arange(len(batch)), size]) + scale

    def expected(self, batch: list[str], times: np.ndarray, column: int) -> np.ndarray:
        """How often each piece is used in ``batch`` under one language, over all ways to cut."""
        cuts, probability = [*self.cuts(batch)], self.probability[:, column]
        ahead = self.forward(batch, cuts, [column])[..., 0]
        whole = np.arange(len(batch)), np.array([len(w) for w in batch])
        behind, used = np.zeros_like(ahead), np.zeros(len(probability))
        behind[whole] = 1
        for begin, end, word, piece in reversed(cuts):
            after = behind[word, end] * probability[piece]
            behind[word, begin] += after
            used += np.bincount(piece, ahead[word, begin] * after * (times / ahead[whole])[word], minlength=len(used))
        return used[:-1]

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each text's words, per language, and the letters in them."""
        total = np.zeros((len(texts), self.scores.shape[1]))
        waiting, new, size = [], set(), 0
        for i, text in enumerate(texts):
            found = Counter(words(text))
            waiting.append((i, found))
            new.update(set(found).difference(self.known))
            size += len(found)
            # New words of many texts are learned together.
            if len(new) >= BATCH_WORDS or size >= WAITING_WORDS or i == len(texts) - 1:
                if len(self.known) + len(new) > KNOWN_WORDS:
                    self.known, self.scores, new = {}, self.scores[:0], {w for _, found in waiting for w in found}
                batch: list[str] = []
                for word in sorted(new, key=len):
                    # The last word is the longest and sets the room that each takes.
                    if batch and (len(batch) + 1) * max(len(word), MAX_LETTERS) > BATCH_WORDS * MAX_LETTERS:
                        self._learn(batch)
                        batch = []
                    batch.append(word)
                if batch:
                    self._learn(batch)
                for k, found in waiting:
                    own = np.fromiter(map(self.known.__getitem__, found), np.int64, len(found))
                    total[k] = np.fromiter(found.values(), float, len(found)) @ self.scores[own]
                waiting, new, size = [], set(), 0
        return total[:, :-1], total[:, -1]

    def _learn(self, batch: list[str]) -> None:
        ends = np.column_stack([self.log_probability(batch), [len(w) for w in batch]])
        start = len(self.known)
        if start + len(batch) > len(self.scores):
            self.scores = np.vstack([self.scores, np.empty((max(len(batch), len(self.scores)), ends.shape[1]))])
        self.scores[start:start + len(batch)] = ends
        self.known.update(zip(batch, range(start, start + len(batch)), strict=True))


def fit_languages(labelled: DataFrame, vocabulary: str, sample: int = SAMPLE_DOCS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The languages of ``labelled`` (id, text, lang) in order, each one's piece probabilities, and how unlikely
    a letter of its texts usually is (minus the mean log probability).

    About ``sample`` texts of each language are used, whole. Rows without text or language teach
    nothing. Word counts stay distributed; only a number for each piece and language is gathered.
    """
    send_package(labelled.sparkSession)
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages, pieces = sorted(sizes), letter_pieces(vocabulary)
    probability = np.full((len(pieces), len(languages)), 1 / len(pieces))
    if not languages:
        return languages, probability, np.ones(0)
    part = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, 1_000_000 * sample // max(n, sample))])

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            found = Counter((lang, w) for lang, text in zip(rows["lang"], rows["text"], strict=True) for w in short_words(text))
            yield pd.DataFrame([(*k, n) for k, n in found.items()], columns=["lang", "word", "n"])

    chosen = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) <= part[F.col("lang")]).select("lang", "text")
    counted = chosen.mapInPandas(count, "lang string, word string, n long")
    counted = stored(counted.groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    spark, place = labelled.sparkSession, {lang: i for i, lang in enumerate(languages)}
    for _ in range(ROUNDS):
        shared = spark.sparkContext.broadcast((pieces, probability))

        def use(frames: Iterator[pd.DataFrame], shared: Broadcast = shared) -> Iterator[pd.DataFrame]:
            model = PieceModel(*shared.value)
            for rows in frames:
                for lang, own in rows.groupby("lang"):
                    used = model.expected(own["word"].tolist(), own["n"].to_numpy(), place[lang])
                    some = np.flatnonzero(used)
                    yield pd.DataFrame({"lang": place[lang], "piece": some, "used": used[some]})

        used = np.zeros_like(probability)
        for r in counted.mapInPandas(use, "lang int, piece int, used double").groupBy("lang", "piece").agg(F.sum("used").alias("used")).collect():
            used[r["piece"], r["lang"]] = r["used"]
        used += 0.01
        probability = used / used.sum(axis=0)

    shared = spark.sparkContext.broadcast((pieces, probability))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = PieceModel(*shared.value)
        for rows in frames:
            for lang, own in rows.groupby("lang"):
                unlikely = -model.log_probability(own["word"].tolist())[:, place[lang]]
                yield pd.DataFrame({"lang": [place[lang]], "unlikely": [own["n"] @ unlikely], "letters": [own["n"] @ own["word"].str.len()]})

    measured = counted.mapInPandas(measure, "lang int, unlikely double, letters long").groupBy("lang").agg(F.sum("unlikely") / F.sum("letters"))
    usual = np.ones(len(languages))
    for lang, unlikely in measured.collect():
        usual[lang] = unlikely
    return languages, probability, usual


def predict_language(docs: DataFrame, languages: list[str], probability: np.ndarray, usual: np.ndarray, vocabulary: str, text: str = "text",
                     columns: tuple[str, str, str] = ("lang_pred", "score", "strangeness")) -> DataFrame:
    """``docs`` with the most likely language of each text, its probability among all learned ones, and how strange
    the text is for that language: 1 if its letters are as likely as usual there, 2 if each is twice as unlikely on the
    logarithmic scale. Texts in a language that was not learned mostly have 2 and more; very short ones are never far from 1.

    Texts that are missing or hold no letter, and all texts if no language was learned, are ``und``
    with score 0 and no strangeness. Languages that fit equally well share the probability, and the first in the
    alphabet is named. The three columns replace columns of those names.
    """
    send_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((letter_pieces(vocabulary), probability))

    @F.pandas_udf("lang string, score double, strangeness double")
    def tell(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = PieceModel(*shared.value)
        for texts in batches:
            texts = texts.fillna("")
            told = pd.DataFrame({"lang": UNDETERMINED, "score": 0.0, "strangeness": None}, index=texts.index)
            if languages:
                score, letters = model.score(texts.tolist())
                share = np.exp(score - score.max(axis=1, keepdims=True))
                share /= share.sum(axis=1, keepdims=True)
                # Word characters such as ² and ① are no letters.
                spoken = np.array([any(map(str.isalpha, t)) for t in texts], bool)
                told["lang"] = np.where(spoken, np.array(languages, object)[share.argmax(axis=1)], UNDETERMINED)
                told["score"] = np.where(spoken, share.max(axis=1), 0.0)
                expected = usual[share.argmax(axis=1)]
                strange = (USUAL_LETTERS * expected - score.max(axis=1)) / ((USUAL_LETTERS + letters) * expected)
                told["strangeness"] = np.where(spoken, strange, np.nan)
            yield told

    # The first column holds all three until the others are taken from it.
    told = docs.withColumn(columns[0], tell(text))
    return told.withColumns({name: F.col(columns[0])[part] for name, part in zip(columns, ("lang", "score", "strangeness"), strict=True)})

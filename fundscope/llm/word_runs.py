"""Finds stretches of words that repeat with a fixed period, and the text without the repeats.

Words ``period`` apart are equal all through such a run, so the text overlaps itself at that lag. The
shortest run allowed guarantees how long the overlap is, which sets the length of the word sequences
that are indexed: any run holds one of them twice, ``period`` apart and with no other occurrence between,
as it is at least a period long. Neighbouring occurrences are therefore the only pairs looked at. Each is
extended both ways along its diagonal (all words at its lag), and a table of how far each lag has been
followed keeps later pairs on the same diagonal from being extended again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.shared import send_package, unused

# Words of many texts that are searched at once; a longer text is searched alone.
BATCH_WORDS = 200_000

Run = tuple[int, int, int]  # first word, words, period


def repeated(keys: np.ndarray) -> np.ndarray:
    """Numbers that are equal where ``keys`` are, and -1 for keys that occur once."""
    order = np.argsort(keys)
    new = np.concatenate([[True], np.diff(keys[order]) != 0, [True]])
    names = np.empty(len(keys), np.int64)
    names[order] = np.where(new[:-1] & new[1:], -1, np.cumsum(new[:-1]) - 1)
    return names


def joined(names: np.ndarray, ahead: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the sequences at a position and ``ahead`` of it both repeat, and the numbers of the
    longer sequences that they form."""
    at = np.flatnonzero((names[:-ahead] >= 0) & (names[ahead:] >= 0)) if ahead else np.flatnonzero(names >= 0)
    return at, repeated(names[at] * len(names) + names[at + ahead]) if len(at) else at


def overlap(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The stretch around ``at`` in which every word equals the one ``lag`` later."""
    begin, end, size = at, at, 64
    while True:
        same = words[end:min(end + size, len(words) - lag)] == words[end + lag:end + lag + size]
        end += len(same) if same.all() else int(same.argmin())
        if not len(same) or not same.all():
            break
        size *= 2
    size = 64
    while True:
        low = max(begin - size, 0)
        same = (words[low:begin] == words[low + lag:begin + lag])[::-1]
        begin -= len(same) if same.all() else int(same.argmin())
        if not len(same) or not same.all():
            return begin, end
        size *= 2


def find_runs(texts: list[list[bytes]], least_words: int, least_times: int) -> list[list[Run]]:
    """The runs in each of several texts, given as lists of words, by start and period."""
    sizes = np.array([len(t) for t in texts], np.int64)
    found: list[list[Run]] = [[] for _ in texts]
    if not sizes.sum():
        return found
    codes = pd.factorize(np.array([w for t in texts for w in t], object))[0].astype(np.int64)
    # Words of different texts get different numbers, so no sequence repeats beyond its text.
    words = codes + np.repeat(np.arange(len(texts)), sizes) * (codes.max() + 1)
    begins, names, length = np.cumsum(sizes) - sizes, repeated(words), 1
    # Periods looked for together (above low, up to high), and how long the overlap of their runs is at least.
    spans = [(0, 1), *((1 << i, 2 << i) for i in range(int(sizes.max()).bit_length()))]
    for wanted, low, high in sorted((max(least_words - high, (least_times - 1) * (low + 1)), low, high) for low, high in spans):
        if wanted > sizes.max() or not (names >= 0).any():
            break
        while 2 * length <= wanted:
            at, longer = joined(names, length)
            names = np.full(len(names), -1)
            names[at] = longer
            length *= 2
        at, sequence = joined(names, wanted - length)
        at, sequence = at[sequence >= 0], sequence[sequence >= 0]
        order = np.argsort(sequence, kind="stable")
        lag = np.diff(at[order])
        pairs = np.flatnonzero((np.diff(sequence[order]) == 0) & (lag > low) & (lag <= high))
        lags = np.zeros(len(words) + 1, np.int64)
        lags[at[order[pairs]]] = lag[pairs]
        covered: dict[int, int] = {}
        # A pair right behind another one at its lag is covered by that one's extension.
        for i in np.flatnonzero((lags != 0) & (lags != np.roll(lags, 1))).tolist():
            period = int(lags[i])
            if i >= covered.get(period, 0):
                begin, covered[period] = overlap(words, i, period)
                size = covered[period] - begin + period
                if size >= max(least_words, least_times * period):
                    text = int(np.searchsorted(begins, begin, side="right")) - 1
                    found[text].append((begin - int(begins[text]), size, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words that are in no run or only in the first period of each, joined by blanks."""
    if runs:
        drop = np.zeros(len(words) + 1, np.int64)
        for start, size, period in runs:
            drop[start + period] += 1
            drop[start + size] -= 1
        words = [w for w, d in zip(words, np.cumsum(drop).tolist(), strict=False) if not d]
    return b" ".join(words)


def word_runs(docs: DataFrame, least_words: int = 6, least_times: int = 4, text: str = "text",
              columns: tuple[str, str] = ("runs", "collapsed")) -> DataFrame:
    """``docs`` with the runs of each text and the text that is left when every run is cut to its first
    period, its words joined by blanks (the two columns replace columns of those names).

    A run is a longest stretch of words in which words ``period`` apart are equal, for the smallest such
    period; it has at least ``least_words`` words and ``least_times`` (3 or more) periods. Words lie
    between ASCII white space. Missing and empty texts have no runs and leave an empty text; each row is
    looked at for itself, so keys may be missing or repeat.
    """
    if least_times < 3:
        raise ValueError("runs of fewer than three periods are not guaranteed to be found")
    send_package(docs.sparkSession)

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            runs, kept, held, size = [], [], [], 0
            for i, text in enumerate(texts.fillna("")):
                held.append(text.encode("utf-8").split())
                size += len(held[-1])
                # Only the words of a part of the batch are held at a time.
                if size >= BATCH_WORDS or i == len(texts) - 1:
                    found = find_runs(held, least_words, least_times)
                    runs += [[dict(zip(("start", "length", "period"), r, strict=True)) for r in own] for own in found]
                    kept += [collapse(w, r).decode("utf-8") for w, r in zip(held, found, strict=True)]
                    held, size = [], 0
            yield pd.DataFrame({"runs": runs, "collapsed": kept})

    own, = unused(docs, "found")
    rows = docs.withColumn(own, find(text))
    return rows.withColumns({columns[0]: F.col(own)["runs"], columns[1]: F.col(own)["collapsed"]}).drop(own)

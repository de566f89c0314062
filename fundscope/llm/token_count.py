"""Token counts of whole texts from a tokenizer compiled into a finite-state transducer.

A byte-pair tokenizer that marks word ends cuts a text into pieces (words, digits, runs of other
signs) and encodes each piece on its own. Inside a piece, the encoding of every prefix ends in
exactly one token, and that token is fixed by the few earlier positions from which a vocabulary
entry may still be running. Those positions are the state of a deterministic transducer over bytes;
each transition carries the change in the number of tokens. Its states are built when a text first
needs them, as the full automaton of a 49,000-token vocabulary would be far larger than the part
that texts visit.

Texts are counted a batch at a time. The batch is cut into equally long chunks that all advance
together, one byte per step. A chunk's state map is constant after its first piece end, so only its
head depends on the state in which the chunk before it ended. The heads' state maps are composed in a
prefix scan, and a running total over all bytes gives each text its count. Work grows with the bytes
read, whatever the length of a single text.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.shared import send_package

LETTER, DIGIT, OTHER = 1, 2, 3
# What the tokenizer splits off after an apostrophe, as a piece of its own.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
LANES = 8192
# Transition tables above this number of states are dropped and built anew (about 170 MB).
MAX_STATES = 120_000
# Characters counted at once; longer texts are cut at white space, which no piece crosses.
BATCH_CHARS = 4_000_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Transducer:
    """Counts tokens as the tokenizer file at ``path`` would give them, without special tokens
    added around a text. Only byte-level BPE with an end-of-word mark is supported."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        suffix = model.get("end_of_word_suffix")
        if model.get("type") != "BPE" or not suffix:
            raise ValueError(f"{path} is not a BPE tokenizer with an end-of-word mark")
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        symbols = byte_symbols()

        def word(token: str) -> str:
            """A token as a string of symbols 0-255, its last one raised by 256 at a word end."""
            ends = token.endswith(suffix) and token != suffix
            s = [symbols[c] for c in (token[:-len(suffix)] if ends else token)]
            return "".join(map(chr, s[:-1] + [s[-1] + 256 * ends]))

        self.merged: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[str, str, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = (word(t) for t in (merge if isinstance(merge, list) else merge.split(" ")))
            self.merged[left, right] = rank
            self.parts[left + right] = (left, right, rank)
        self.tokens = {chr(s) for s in range(512)} | set(self.parts)
        self.begun = {t[:n] for t in self.tokens for n in range(1, len(t))}
        self.fits = lru_cache(1 << 18)(self._fits)
        self._reset()

    def _reset(self) -> None:
        start = ("", ((0, None, 0),))
        self.states, self.numbers = [start], {start: 0}
        self.columns = np.full(513, -1, np.int64)  # symbol (512: skip) to table column
        self.columns[512] = 0
        self.symbol_of = [512]
        self.next, self.weight = np.full((1024, 128), -1, np.int32), np.zeros((1024, 128), np.int8)
        self.next[0, 0] = 0

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The symbols that stand at one edge of ``token`` while it is merged, each with the rank
        of the merge that replaces it."""
        spine, until = [], float("inf")
        while token in self.parts:
            spine.append((token, until))
            until = self.parts[token][2]
            token = self.parts[token][side]
        return [(token, until), *reversed(spine)]

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging leaves the two tokens apart when they stand side by side."""
        a, b, i, j = self._edge(left, 1), self._edge(right, 0), 0, 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            rank = self.merged.get((x, y), float("inf"))
            if rank < x_until and rank <= y_until and rank != float("inf"):
                return False
            if x_until == y_until == float("inf"):
                return True
            if x_until <= y_until:
                i += 1
            if y_until <= x_until:
                j += 1

    def _step(self, state: tuple, symbol: int) -> tuple[tuple, int]:
        """Next state and change in the token count. A state holds the bytes read that may still
        belong to a running token, and for each possible start of such a token its distance, the
        token before it and the count there, relative to the count here."""
        tail, starts = state
        tail += chr(symbol)
        for back, before, count in starts:
            token = tail[len(tail) - back - 1:]
            if token in self.tokens and (before is None or self.fits(before, token)):
                change = count + 1
                break
        if symbol >= 256:
            return self.states[0], change
        running = [(back + 1, before, count - change) for back, before, count in starts
                   if tail[len(tail) - back - 1:] in self.begun]
        tail = tail[len(tail) - running[0][0]:] if running else ""
        return (tail, (*running, (0, token, 0))), change

    def _fill(self, state: np.ndarray, column: np.ndarray) -> None:
        for s, c in {*zip(state.tolist(), column.tolist(), strict=True)}:
            after, change = self._step(self.states[s], self.symbol_of[c])
            if after not in self.numbers:
                self.numbers[after] = len(self.states)
                self.states.append(after)
                if len(self.states) > len(self.next):
                    self.next = np.concatenate([self.next, np.full_like(self.next, -1)])
                    self.weight = np.concatenate([self.weight, np.zeros_like(self.weight)])
            self.next[s, c], self.weight[s, c] = self.numbers[after], change

    def _run(self, columns: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Advance all lanes through ``columns`` (steps x lanes)."""
        weights = np.empty(columns.shape, np.int8)
        for t, column in enumerate(columns):
            after = self.next[state, column]
            missing = after < 0
            if missing.any():
                self._fill(state[missing], column[missing])
                after = self.next[state, column]
            weights[t] = self.weight[state, column]
            state = after
        return weights, state

    def _columns(self, symbols: np.ndarray) -> np.ndarray:
        new = np.flatnonzero((np.bincount(symbols, minlength=513) > 0) & (self.columns < 0))
        if len(new):
            self.columns[new] = len(self.symbol_of) + np.arange(len(new))
            self.symbol_of += new.tolist()
            while len(self.symbol_of) > self.next.shape[1]:
                self.next = np.concatenate([self.next, np.full_like(self.next, -1)], axis=1)
                self.weight = np.concatenate([self.weight, np.zeros_like(self.weight)], axis=1)
        return self.columns[symbols].astype(np.int16)

    def changes(self, symbols: np.ndarray) -> np.ndarray:
        """The change in the token count at each symbol of a sequence of whole pieces."""
        if len(self.states) > MAX_STATES:
            self._reset()
        steps = max(64, -(-len(symbols) // LANES))
        lanes = -(-len(symbols) // steps)
        padded = np.full(steps * lanes, 512)
        padded[:len(symbols)] = symbols
        ends = np.logical_or(padded >= 256, padded == 512).reshape(lanes, steps)
        closed = ends.any(axis=1)
        head = np.where(closed, ends.argmax(axis=1) + 1, steps)  # up to the first piece end
        head[0] = 0
        in_head = np.arange(steps)[:, None] < head
        columns = np.ascontiguousarray(self._columns(padded).reshape(lanes, steps).T)
        total, last = self._run(np.where(in_head, 0, columns), np.zeros(lanes, np.int32))
        closed[0] = True
        self._add_heads(total, columns, in_head, closed, last)
        return total.T.reshape(-1)[:len(symbols)]

    def _add_heads(self, total: np.ndarray, columns: np.ndarray, in_head: np.ndarray, closed: np.ndarray, last: np.ndarray) -> None:
        """Add the changes in the chunks' heads to ``total``.

        A head begins in the state that the chunk before it ends in. Where that one holds no piece end, the
        state is open, so state maps are built: what a head does from each state that may come up. Most states
        lead to the same one after a few bytes, so a map needs few entries. The maps are then composed from
        left to right, in steps that double in width.
        """
        lanes = np.arange(1, in_head.shape[1])
        states = np.where(closed[:-1], last[:-1], 0)
        entry: dict[tuple[int, int], int] = {}  # (chunk, state before it) to its place in the lists below
        owners, parts, after = [], [], []
        while len(lanes):
            entry.update(zip(zip(lanes.tolist(), states.tolist(), strict=True), range(len(entry), len(entry) + len(lanes)), strict=True))
            rows = int(in_head[:, lanes].sum(axis=0).max())
            part, ends = self._run(np.where(in_head[:rows, lanes], columns[:rows, lanes], 0), states)
            owners += lanes.tolist()
            parts += list(part.T)
            after += ends.tolist()
            onward = {(c + 1, s) for c, s in zip(lanes.tolist(), ends.tolist(), strict=True) if not closed[c] and c + 1 < len(closed)}
            new = sorted(onward.difference(entry))
            lanes, states = (np.array(x, np.int64) for x in zip(*new, strict=True)) if new else (np.empty(0, np.int64),) * 2
        # The entries that follow a chunk with a known end are real, and so is each that a real one leads to.
        real = np.array([bool(closed[c - 1]) for c in owners] + [False])
        following = np.array([entry.get((c + 1, s), len(owners)) if not closed[c] else len(owners) for c, s in zip(owners, after, strict=True)] + [len(owners)])
        for _ in range(len(closed).bit_length()):
            real[following[real]] = True
            following = following[following]
        for i in np.flatnonzero(real[:-1]).tolist():
            total[:len(parts[i]), owners[i]] += parts[i]

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text, however long."""
        total, batch, owners, size = np.zeros(len(texts), np.int64), [], [], 0
        for i, text in enumerate(texts):
            for part in parts_of(text, BATCH_CHARS):
                batch.append(part)
                owners.append(i)
                size += len(part)
                if size >= BATCH_CHARS:
                    np.add.at(total, owners, self._count(batch))
                    batch, owners, size = [], [], 0
        if batch:
            np.add.at(total, owners, self._count(batch))
        return total

    def _count(self, texts: list[str]) -> np.ndarray:
        extra = np.zeros(len(texts), np.int64)
        plain = []
        for i, text in enumerate(texts):
            if "<" in text:
                text, extra[i] = self.special.subn("\n", text)
            if not text.isascii():
                # Lower case is taken sign by sign: a final sigma stays like any other.
                text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
            plain.append(text.lower())
        symbols, kept = pieces("\n".join(plain))
        if not len(symbols):
            return extra
        running = np.concatenate([[0], np.cumsum(self.changes(symbols), dtype=np.int64)])
        size = np.array([len(t) if t.isascii() else len(t.encode()) for t in plain])
        bound = np.concatenate([[0], np.cumsum(size + 1)])
        at = np.concatenate([[0], np.cumsum(kept, dtype=np.int64), [kept.sum()]])[bound]
        return extra + np.diff(running[at])


def parts_of(text: str, size: int) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters that end before white space."""
    start = 0
    while len(text) - start > size and (gap := re.compile(r"[ \n]").search(text, start + size)):
        yield text[start:gap.start()]
        start = gap.start()
    yield text[start:]


@lru_cache(1)
def sign_classes() -> np.ndarray:
    """Class of every code point: 0 white space, letter, digit (any number), other."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for i in range(0x110000):
        kind = unicodedata.category(chr(i))
        if kind[0] in "LNZ":
            kinds[i] = {"L": LETTER, "N": DIGIT, "Z": 0}[kind[0]]
    kinds[[9, 10, 11, 12, 13, 0x85]] = 0
    return kinds


def pieces(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all pieces of a lower-case text, raised by 256 at each piece's last byte, and a
    mark for every byte of the text that tells whether it belongs to a piece."""
    signs = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kind = np.append(sign_classes()[signs], 0)
    begins = (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)
    begins = np.concatenate([[True], begins])
    for i in np.flatnonzero((signs == 39) & begins[:-1]).tolist():
        for letters in CONTRACTIONS:
            if text.startswith(letters, i + 1):
                begins[i + 1:i + 1 + len(letters)] = False
                begins[i + 1 + len(letters)] = True
                break
    inside = kind[:-1] > 0
    ends = inside & begins[1:]
    data = np.frombuffer(text.encode(), np.uint8).astype(np.int16)
    if len(data) == len(signs):
        return (data + 256 * ends)[inside], inside
    first = np.flatnonzero((data & 0xC0) != 0x80)
    width = np.diff(np.append(first, len(data)))
    data[(first + width - 1)[ends]] += 256
    inside = np.repeat(inside, width)
    return data[inside], inside


@lru_cache(1)
def transducer(path: str) -> Transducer:
    """One transducer for each Python worker, kept from task to task."""
    return Transducer(path)


def token_count(spark: SparkSession, text: str | Column, tokenizer: str) -> Column:
    """Tokens of a text column under the tokenizer file ``tokenizer``; null and empty texts have
    none. The file must be readable at that path on every executor."""
    send_package(spark)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(transducer(tokenizer).count(texts.fillna("").tolist()))

    return count(text)

"""Finds e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Exact rules find those written the usual way. A neural tagger, trained on what the rules find and on the
same data rewritten in unusual ways ("name (at) host (dot) org"), looks for the rest: it reads every part of a text
around a digit or an at sign, without which none of these can be written, and what it marks counts only if
its plain form passes the checks of the rules.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.shared import send_package, unused
from fundscope.llm.span_tagger import WINDOW, Spans, SpanTagger

KINDS = ("email", "ip", "card", "phone")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match never begins inside of a row of digits, which the first sign says to save time on long ones.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Signs of an address or number, and the same for Spark.
SIGN = re.compile(r"[0-9@]|[\[(] ?at ?[\])]")
AT, DOT = re.compile(r" ?(?:@|[\[(] ?at ?[\])]) ?"), re.compile(r" ?(?:[\[(] ?(?:dot|\.) ?[\])]|\.) ?")
# Texts that the tagger is trained on, chosen by their hash, and the most stretches taken from one of them.
SAMPLE_TEXTS, STRETCHES = 2000, 4


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def valid(kind: int, text: str) -> bool:
    """Whether a match of the pattern of ``kind`` has sensible numbers."""
    if kind == 1:
        return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in text.split("."))
    number = digits(text)
    if kind == 2:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))] if 14 <= len(number) <= 19 else [1]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == 0 or 10 <= len(number) <= 15


def by_rules(text: str) -> Spans:
    """``(kind, begin, end)`` of everything written the usual way, by begin and kind."""
    found, last = [], 0
    for host in HOST.finditer(text):
        begin = host.start()
        while begin > last and text[begin - 1] in NAME:
            begin -= 1
        if begin < host.start():
            last = host.end()
            found.append((0, begin, last))
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if valid(kind, m.group())]
    return sorted(found, key=lambda s: (s[1], s[0]))


def plain(kind: int, text: str) -> str | None:
    """An unusually written address or number in its usual form; None if it isn't one."""
    if kind < 2:
        text = DOT.sub(".", AT.sub("@", text))
        whole = by_rules(text)
        return text if whole == [(kind, 0, len(text))] else None
    if not re.fullmatch(r"[+(]?[0-9](?:[ ()./_-]{0,3}[0-9])+", text):
        return None
    # Without its parts set apart, a number of some ten digits can be anything.
    return digits(text) if valid(kind, text) and (kind == 2 or len(re.findall("[0-9]+", text)) > 2) else None


def rewritten(kind: int, text: str, chance: random.Random) -> str:
    """``text`` as people write it to hide it from programs, or in another country's habit."""
    left, right = chance.choice(["()", "[]"])
    pad = chance.choice(["", " "])
    if kind == 0:
        name, host = text.split("@")
        dot = chance.choice([".", f"{pad}{left}dot{right}{pad}"])
        return f"{name}{pad}{left}at{right}{pad}{host.replace('.', dot)}"
    if kind == 1:
        return text.replace(".", f"{left}.{right}")
    number, mark = digits(text), chance.choice("./_") if kind == 2 else chance.choice("./ ")
    if kind == 2:
        return mark.join(number[i:i + 4] for i in range(0, len(number), 4))
    return chance.choice(["", "00"]) + mark.join([number[:-10], number[-10:-7], number[-7:-4], number[-4:]]).lstrip(mark)


def stretches(text: str) -> list[tuple[str, Spans]]:
    """Parts of a text around signs of personal data, with what the rules find in them."""
    found, end = [], 0
    known = by_rules(text)
    for sign in SIGN.finditer(text):
        if sign.start() >= end and len(found) < STRETCHES:
            begin, end = max(0, sign.start() - WINDOW), sign.start() + WINDOW
            found.append((text[begin:end], [(k, b - begin, e - begin) for k, b, e in known if begin <= b and e <= end]))
    return found


def examples(known: list[tuple[str, Spans]], seed: int = 0) -> tuple[list[str], list[Spans]]:
    """Windows to train on: every stretch as it is, and with its data rewritten."""
    chance, texts, spans = random.Random(seed), [], []
    for text, own in known:
        for change in (False, True, True) if own else (False,):
            parts, moved, last, size = [], [], 0, 0
            for kind, begin, end in own:
                if begin >= last:
                    shown = rewritten(kind, text[begin:end], chance) if change else text[begin:end]
                    size += begin - last
                    parts += [text[last:begin], shown]
                    moved.append((kind, size, size + len(shown)))
                    size, last = size + len(shown), end
            whole = "".join([*parts, text[last:]])
            begin = chance.randint(0, max(0, len(whole) - WINDOW))
            texts.append(whole[begin:begin + WINDOW])
            spans.append([(k, max(b - begin, 0), min(e - begin, WINDOW)) for k, b, e in moved if e > begin and b < begin + WINDOW])
    return texts, spans


def fit_tagger(docs: DataFrame, text: str = "text", sample: int = SAMPLE_TEXTS) -> SpanTagger | None:
    """A tagger trained on about ``sample`` texts that hold signs of personal data; None if they hold none."""
    send_package(docs.sparkSession)
    some = docs.where(F.col(text).rlike(SIGN.pattern)).select(F.col(text).alias("text"))
    part = 1_000_000 * sample // max(some.count(), sample)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(t, [x for s in own for x in s]) for whole in frame["text"] for t, own in stretches(whole)]
            yield pd.DataFrame(found, columns=["text", "spans"])

    chosen = some.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < part)
    rows = chosen.mapInPandas(cut, "text string, spans array<int>").distinct().collect()
    known = sorted((r["text"], [tuple(r["spans"][i:i + 3]) for i in range(0, len(r["spans"]), 3)]) for r in rows)
    if not any(own for _, own in known):
        return None
    tagger = SpanTagger(len(KINDS))
    tagger.fit(*examples(known))
    return tagger


def added(tagger: SpanTagger, texts: list[str], known: list[Spans]) -> list[Spans]:
    """What the tagger finds beside the ``known`` spans of each text."""
    signs = [np.array([m.start() for m in SIGN.finditer(t)], np.int64) for t in texts]
    result = []
    for text, own, marked in zip(texts, known, tagger.spans(texts, signs), strict=True):
        taken, new = sorted((b, e) for _, b, e in own), []
        for kind, begin, end in marked:
            piece = text[begin:end]
            begin += len(piece) - len(piece.lstrip(" \n.,;:!?"))
            end = begin + len(piece.strip(" \n.,;:!?"))
            at = bisect_left(taken, (end, 0))
            # Spans of the four kinds may cover each other, so a few before this one can reach it.
            free = all(e <= begin for _, e in taken[max(0, at - len(KINDS)):at])
            if free and not text[begin - 1:begin].isalnum() and not text[end:end + 1].isalnum() and plain(kind, text[begin:end]):
                new.append((kind, begin, end))
        result.append(new)
    return result


def personal_data(docs: DataFrame, tagger: SpanTagger | None = None, text: str = "text", column: str = "personal") -> DataFrame:
    """``docs`` with an array of all personal data in each text, by begin and kind (it replaces a column
    of that name): ``kind``, ``begin`` and ``end`` in characters, and whether it is written the usual way
    (``by_rule``). Without a ``tagger`` only such data are found.

    Missing and empty texts hold none. Each row is looked at for itself, so keys may be missing or repeat.
    """
    send_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tagger and tagger.weights)

    @F.pandas_udf("array<struct<kind: string, begin: long, end: long, by_rule: boolean>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value and SpanTagger(len(KINDS), shared.value)
        for texts in batches:
            whole = texts.fillna("").tolist()
            known = [by_rules(t) if SIGN.search(t) else [] for t in whole]
            more = added(own, whole, known) if own else [[] for _ in whole]
            yield pd.Series([[{"kind": KINDS[k], "begin": b, "end": e, "by_rule": rule} for b, k, e, rule in
                              sorted([(b, k, e, True) for k, b, e in base] + [(b, k, e, False) for k, b, e in extra])]
                             for base, extra in zip(known, more, strict=True)], dtype=object)

    own, = unused(docs, "found")
    rows = docs.withColumn(own, find(text))
    return rows.withColumn(column, F.col(own)).drop(own)

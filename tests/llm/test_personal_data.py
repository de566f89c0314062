"""Personal data: the rules against plain patterns, the tagger on data it was not trained on."""

import random
import re

import numpy as np
import pytest

from fundscope.llm import jobs
from fundscope.llm.personal_data import KINDS, added, by_rules, examples, fit_tagger, personal_data, plain, rewritten
from fundscope.llm.span_tagger import SpanTagger, labels, signs

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(number):
    return sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(number))) % 10 == 0


def slow_rules(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", m.group())
            fits = [True, kind == 1 and max(map(int, m.group().split("."))) < 256, 14 <= len(number) <= 19 and luhn(number), 10 <= len(number) <= 15]
            if fits[kind]:
                found.append((kind, *m.span()))
    return sorted(found, key=lambda s: (s[1], s[0]))


def test_rules():
    chance = random.Random(0)
    # Made-up pieces of addresses and numbers in any order.
    pieces = ["@", "a", "b.", ".", "1", "25", "300", "-", " ", "+1", "(0", "4952935900253052", "\n", "é", "%", "1.2.3.4", "+1 (017) 555-7713"]
    for _ in range(20_000):
        text = "".join(chance.choice(pieces) for _ in range(chance.randint(0, 25)))
        assert by_rules(text) == slow_rules(text), text


@pytest.mark.parametrize("text", ["1" * 200_000, "a" * 200_000 + "@", "+1" + " " * 200_000, "1." * 100_000, "@a" * 100_000])
def test_long_texts_take_no_long_time(text):
    assert by_rules(text) == ([(1, i, i + 7) for i in range(0, 199_996, 8)] if text.startswith("1.") else [])


def invented(chance):
    """A made-up address or number of each kind."""
    part = [str(chance.randint(0, 255)) for _ in range(4)]
    card = "4" + "".join(chance.choice("0123456789") for _ in range(14))
    card += next(d for d in "0123456789" if luhn(card + d))
    letters = "".join(chance.choice("aeioulmnrst") for _ in range(7))
    return [f"{letters}.{part[0]}@mail{part[1]}.example.com", ".".join(part), card, f"+1 ({chance.randint(100, 999)}) 555-{chance.randint(1000, 9999)}"]


def sentences(chance, number):
    """Texts of made-up words around one piece of personal data each, and where it is."""
    found = []
    for i in range(number):
        words = ["".join(chance.choice("aeioulmnrst") for _ in range(chance.randint(2, 9))) for _ in range(20)]
        kind, at = i % len(KINDS), chance.randint(3, 15)
        value, before = invented(chance)[kind], " ".join(words[:at]) + " "
        found.append((f"{before}{value} {' '.join(words[at:])}.", [(kind, len(before), len(before) + len(value))]))
    return found


def test_gradients():
    tagger = SpanTagger(2, seed=1)
    tagger.weights = {k: v.astype(float) for k, v in tagger.weights.items()}
    x, y = signs(["call me 12 or a@b", "nothing here!"], 20).T, labels([[(0, 8, 10), (1, 14, 17)], []], 20).T
    changes = tagger._gradients(x, y)[1]
    for name, weights in tagger.weights.items():
        at = np.unravel_index(np.abs(changes[name]).argmax(), weights.shape)
        kept, loss = weights[at], []
        for step in (1e-5, -1e-5):
            weights[at] = kept + step
            loss.append(tagger._gradients(x, y)[0])
        weights[at] = kept
        assert np.isclose(changes[name][at], (loss[0] - loss[1]) / 2e-5, rtol=1e-4)


@pytest.fixture(scope="module")
def tagger():
    trained = SpanTagger(len(KINDS))
    trained.fit(*examples(sentences(random.Random(1), 700)))
    return trained


def test_finds_unusual_forms(tagger):
    chance, texts, spans = random.Random(2), [], []
    for text, [(kind, begin, end)] in sentences(chance, 200):
        shown = rewritten(kind, text[begin:end], chance)
        texts.append(text[:begin] + shown + text[end:])
        spans.append((kind, begin, begin + len(shown)))
    usual = [by_rules(t) for t in texts]
    found = added(tagger, texts, usual)
    assert sum(s in f or s in u for s, f, u in zip(spans, found, usual, strict=True)) > 0.8 * len(texts)
    assert sum(len(f) for f in found) < 1.1 * len(texts)
    # Codes and counts, made up for the test, are no personal data.
    clean = ["the token is 04dbebab91ab85687d33eeaaf9ac699e1188f962 here", "in 2021 we had 3.5 of 12, or 1/2", "version 1.2 (build 77) at 10:30"]
    assert added(tagger, clean, [[]] * 3) == [[], [], []]


def test_spans_across_windows(tagger):
    """A span is found wherever the windows that the text is read in begin."""
    chance = random.Random(3)
    filler = "".join(chance.choice("aeioulmnrst  ") for _ in range(400))
    value = rewritten(2, invented(chance)[2], chance)
    texts = [f"{filler[:n]} {value} {filler[:50]}" for n in range(0, 400, 7)]
    found = added(tagger, texts, [[]] * len(texts))
    assert sum(t[b:e] == value for t, own in zip(texts, found, strict=True) for _, b, e in own) > 0.8 * len(texts)


def test_plain():
    assert plain(0, "ann.5 (at) mail [dot] example.com") == "ann.5@mail.example.com"
    assert plain(1, "10[.]0[.]0[.]1") == "10.0.0.1" and plain(1, "10[.]0[.]0[.]999") is None
    assert plain(2, "4952_9359_0025_3052") and plain(2, "4952_9359_0025_3053") is None
    assert plain(3, "(017) 555-7713") and plain(3, "0175557713") is None


def test_odd_documents(spark, tagger, odd_documents, no_documents):
    rows = odd_documents.withColumnRenamed("slot", "found")
    for own in (tagger, None):
        found = personal_data(rows, own).collect()
        assert len(found) == rows.count() and set(found[0].asDict()) == {*rows.columns, "personal"}
        assert all([(KINDS.index(s.kind), s.begin, s.end) for s in r.personal if s.by_rule] == by_rules(r.text or "") for r in found)
    assert personal_data(no_documents, tagger).count() == 0
    assert fit_tagger(no_documents) is fit_tagger(odd_documents.where("doc_id = 3")) is None


def test_documents(spark, sf0001, documents):
    found = {r.doc_id: r for r in jobs.personal_data_spans(spark, sf0001).collect()}
    assert len(found) == documents.count()
    for r in documents.collect():
        own = by_rules(r.text or "")
        assert [found[r.doc_id][f"n_{k}"] for k in KINDS] == [sum(x == i for x, _, _ in own) for i in range(4)]
        assert {f"{KINDS[k]}:{b}:{e}" for k, b, e in own} <= set(found[r.doc_id].spans.split(","))

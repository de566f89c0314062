"""Runs of repeated words against a search of every period at every place."""

import random

import pytest

from fundscope.llm.word_runs import find_runs, word_runs


def slow_runs(words, least, times):
    found = []
    for period in range(1, len(words) // times + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)]
        begin = 0
        while begin < len(same):
            end = begin
            while end < len(same) and same[end]:
                end += 1
            run = words[begin:end + period]
            if len(run) >= max(least, times * period) and not any(run[p:] == run[:-p] for p in range(1, period)):
                found.append((begin, len(run), period))
            begin = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(chance):
    words = []
    while len(words) < chance.randint(0, 80):
        unit = [chance.choice([b"a", b"b", b"c"][:chance.randint(1, 3)]) for _ in range(chance.randint(1, 9))]
        words += (unit * chance.randint(1, 8))[:chance.randint(1, 60)]
    return words


@pytest.mark.parametrize("times", [3, 4, 5])
def test_find_runs(times):
    chance = random.Random(times)
    for _ in range(400):
        texts, least = [repetitive(chance) for _ in range(3)], chance.choice([1, 6, 10])
        assert find_runs(texts, least, times) == [slow_runs(t, least, times) for t in texts]


def test_long_runs():
    assert find_runs([[b"x"] * 500_000, []], 6, 4) == [[(0, 500_000, 1)], []]
    assert find_runs([[b"%d" % (i % 700) for i in range(100_000)]], 6, 4) == [[(0, 100_000, 700)]]


def test_odd_documents(spark, odd_documents, no_documents):
    rows = odd_documents.withColumnRenamed("slot", "runs")
    found = word_runs(rows).collect()
    assert len(found) == rows.count() and set(found[0].asDict()) == {*rows.columns, "collapsed"}
    for r in found:
        words = (r.text or "").encode().split()
        runs = slow_runs(words, 6, 4) if len(words) < 1000 else [(0, len(words), 6)]
        assert [(x.start, x.length, x.period) for x in r.runs] == runs
        if not runs:
            assert r.collapsed == b" ".join(words).decode()
    assert {r.collapsed for r in found if r.text and len(r.text) > 100_000} == {"One long text, again and again."}
    assert word_runs(no_documents).count() == 0
    with pytest.raises(ValueError):
        word_runs(odd_documents, least_times=2)


def test_overlapping_runs(spark):
    text = "a a a a a a b " * 4 + "end"
    row = word_runs(spark.createDataFrame([(text,)], "text string")).first()
    assert [tuple(r) for r in row.runs] == [(0, 28, 7), (0, 6, 1), (7, 6, 1), (14, 6, 1), (21, 6, 1)][1:2] + [(0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)]
    assert row.collapsed == "a b end"

"""Column expressions on small hand-built rows, including missing values and odd text."""

import datetime as dt

from pyspark.sql import functions as F

from fundscope.functions import dates, numeric, text
from fundscope.functions.porter import porter_stem


def test_lengths_and_blank_word_counts(spark):
    rows = [(None,), ("",), (" ",), ("a  b ",), ("tab\there",), ("no break",), ("emoji 😀 x",), ("É",)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(text.char_length("t").alias("n"), text.blank_word_count("t").alias("w")).collect()
    exp = [(3 if s is None else len(s), len(("nan" if s is None else s).split(" "))) for (s,) in rows]
    assert [(r.n, r.w) for r in got] == exp


def test_whitespace_words_and_capitals(spark):
    rows = [(None,), ("",), ("  Two  Words\t",), ("a b c\x1cd\x85e",), ("ÉCOLE Öl abc",)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(text.whitespace_word_count("t").alias("w"), text.upper_count("t").alias("u")).collect()
    exp = [(len((s or "").split()), sum(ch.isupper() for ch in (s or ""))) for (s,) in rows]
    assert [(r.w, r.u) for r in got] == exp


def test_common_word_count(spark):
    df = spark.createDataFrame([("Hi, the cat.", "The, dog."), ("", ""), (None, "x")], "a string, b string")
    got = [r.c for r in df.select(text.common_word_count("a", "b").alias("c")).collect()]
    assert got == [2, 1, 0]


def test_cost_buckets(spark):
    vals = [(-1.0,), (0.0,), (49.99,), (50.0,), (999.99,), (1000.0,), (float("nan"),), (None,)]
    df = spark.createDataFrame(vals, "x double")
    got = [r.b for r in df.select(numeric.bucketize("x", numeric.COST_BUCKET_EDGES).alias("b")).collect()]
    assert got == [0, 1, 1, 2, 5, 6, 7, 7]


def test_safe_division_gives_null(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (3.0, 2.0), (1.0, None)], "a double, b double")
    assert [r.q for r in df.select(numeric.safe_div("a", "b").alias("q")).collect()] == [None, None, 1.5, None]


def test_dates(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 5, 1, 10, 0), dt.datetime(2016, 5, 2, 9, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    r = df.select(*dates.calendar_fields("a"), dates.whole_days_between("a", "b").alias("days"),
                  dates.epoch_nanos("a").alias("ns")).first()
    assert (r.year, r.month, r.day, r.quarter, r.weekday, r.hour, r.minute) == (2016, 5, 1, 2, 6, 10, 0)
    assert r.days == 0
    assert r.ns == int((dt.datetime(2016, 5, 1, 10) - dt.datetime(1970, 1, 1)).total_seconds()) * 10**9


def test_weekday_of_a_known_week(spark):
    days = [dt.datetime(2015, 10, 30, 10, 30) + dt.timedelta(days=i) for i in range(4)]
    df = spark.createDataFrame([(d,) for d in days], "t timestamp_ntz")
    assert [r.w for r in df.select(F.weekday("t").alias("w")).collect()] == [4, 5, 6, 0]


def test_merged_essays(spark):
    rows = [("a", "b", "c", "d"), ("a", "b", None, None), (None, "b", None, None), ("a", None, "c", "d")]
    df = spark.createDataFrame(rows, "e1 string, e2 string, e3 string, e4 string")
    t1, t2 = text.merged_essays("e1", "e2", "e3", "e4")
    got = [(r.x, r.y) for r in df.select(t1.alias("x"), t2.alias("y")).collect()]
    assert got == [("a b", "c d"), ("a ", " b"), (None, " b"), ("a ", "c d")]


def test_join_essays_reads_missing_as_nan(spark):
    df = spark.createDataFrame([("a", None, "", "d")], "e1 string, e2 string, e3 string, e4 string")
    assert df.select(text.join_essays("e1", "e2", "e3", "e4").alias("j")).first().j == "a nan  d"


def test_terms_and_category_tokens(spark):
    df = spark.createDataFrame([("Hello, wörld_2 a b2!", "Music & Arts, Health")], "t string, c string")
    r = df.select(text.terms("t").alias("t"), text.category_tokens("c").alias("c")).first()
    assert r.t == ["hello", "wörld_2", "b2"]
    assert r.c == ["music & arts", " health"]
    missing = spark.createDataFrame([(None,)], "c string").select(text.category_tokens("c").alias("c")).first().c
    assert missing == [""]


def test_porter_stems_of_the_original_paper():
    pairs = {"caresses": "caress", "ponies": "poni", "agreed": "agre", "hopping": "hop", "filing": "file",
             "happy": "happi", "relational": "relat", "conformabli": "conform", "formaliti": "formal",
             "electrical": "electr", "adjustment": "adjust", "adoption": "adopt", "controll": "control",
             "generalizations": "gener", "oscillators": "oscil", "a": "a", "is": "is"}
    assert {w: porter_stem(w) for w in pairs} == pairs


def test_porter_stems_with_later_corrections():
    """Stems worked out by hand from the rules."""
    pairs = {"skies": "sky", "dying": "die", "news": "news", "succeed": "succeed", "ties": "tie", "flies": "fli", "died": "die", "cried": "cri",
             "enjoy": "enjoy", "cry": "cri", "by": "by", "sly": "sli", "dry": "dri", "ably": "abli", "possibly": "possibl", "hopefully": "hope",
             "biologically": "biolog", "geologi": "geolog", "radically": "radic", "used": "use", "aged": "age", "as": "as", "gas": "ga"}
    assert {w: porter_stem(w) for w in pairs} == pairs

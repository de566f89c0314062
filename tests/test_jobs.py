"""Jobs without an SQL statement, checked against brute-force Python versions over the input
tables, by exact round trips, or by their accuracy bounds."""

import math
import os
import tempfile
from collections import Counter, defaultdict

import pandas as pd
import regex

from fundscope.functions.porter import porter_stem
from fundscope.plans import inputs, jobs
from fundscope.sources import tables


def _frame(base_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(tables.table_path(base_dir, name))


def _labelled_ids(base_dir: str) -> set:
    return set(_frame(base_dir, "train_applications")["id"])


def _all_ids(base_dir: str) -> set:
    return _labelled_ids(base_dir) | set(_frame(base_dir, "test_applications")["id"])


def test_random_folds_are_stable_and_cover_every_id(spark, sf001):
    first = {r.id: r.fold for r in jobs.random_folds(spark, sf001).collect()}
    again = {r.id: r.fold for r in jobs.random_folds(spark, sf001).repartition(7).collect()}
    assert first == again
    assert set(first) == _labelled_ids(sf001)
    sizes = Counter(first.values())
    assert set(sizes) == set(range(5))
    n = len(first)
    # A hash spreads ids like a fair die: each fold stays within 4 standard deviations of n/5.
    assert all(abs(s - n / 5) <= 4 * math.sqrt(n * 0.16) for s in sizes.values()), sizes


def test_approx_distinct_teachers_within_five_percent(spark, sf001):
    got = jobs.approx_distinct_teachers(spark, sf001).first()["approx_teachers"]
    teachers = set(_frame(sf001, "train_applications")["teacher_id"].dropna())
    teachers |= set(_frame(sf001, "test_applications")["teacher_id"].dropna())
    assert abs(got - len(teachers)) <= 0.05 * len(teachers)


def test_approx_percentiles_are_values_near_the_rank(spark, sf001):
    got = jobs.approx_price_percentiles(spark, sf001).first()
    res = _frame(sf001, "resources")
    series = {"price_p90": res["price"], "quantity_p90": res["quantity"].astype(float),
              "ttl_cost_p90": res["quantity"] * res["price"]}
    for name, values in series.items():
        xs = sorted(values.dropna())
        n = len(xs)
        v = got[name]
        assert v in set(xs), name
        lo = sum(1 for x in xs if x < v)
        hi = sum(1 for x in xs if x <= v)
        target = 0.9 * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (name, lo, hi, target)


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, float):
        return repr(v)
    return str(v)


def test_table_profile_against_pandas(spark, small_dir):
    got = {(r.table_name, r.column_name): r for r in jobs.table_profile(spark, small_dir).collect()}
    for name in ("train_applications", "test_applications", "resources"):
        df = _frame(small_dir, name)
        for c in df.columns:
            r = got[(name, c)]
            col = df[c]
            non_null = col.dropna()
            assert (r.n_rows, r.n_non_null, r.n_null) == (len(df), len(non_null), len(df) - len(non_null)), (name, c)
            assert r.n_distinct == non_null.nunique(), (name, c)
            values = list(non_null)
            lo = min(values) if values else None
            hi = max(values) if values else None
            assert (r.min_value, r.max_value) == (_as_text(lo), _as_text(hi)), (name, c)


def test_application_ingest_round_trip_and_rerun(spark, small_dir):
    out = tempfile.mkdtemp(prefix="ingest-")
    target = os.path.join(out, "applications")
    first = jobs.application_ingest(spark, small_dir, out_dir=target)
    rows = {r.id: r.asDict() for r in first.collect()}
    assert len(rows) == first.count() == len(_all_ids(small_dir))
    train = _frame(small_dir, "train_applications").drop_duplicates()
    assert train["id"].is_unique
    for rec in train.to_dict("records"):
        got = rows[rec["id"]]
        assert got["split"] == "train" and got["project_is_approved"] == rec["project_is_approved"]
        assert got["project_essay_1"] == rec["project_essay_1"] and got["project_title"] == rec["project_title"]
    assert {r["split"] for r in rows.values()} == {"train", "test"}
    assert all(r["project_is_approved"] is None for r in rows.values() if r["split"] == "test")
    again = {r.id: r.asDict() for r in jobs.application_ingest(spark, small_dir, out_dir=target).collect()}
    assert again == rows


def test_stemmed_text_against_python(spark, small_dir):
    texts = inputs.five_texts(spark, small_dir).toPandas()
    got = {(r.id, r.text_column): r.stem_text for r in jobs.stemmed_text(spark, small_dir).collect()}
    split = regex.compile(r"[^\p{L}\p{N}_]")
    checked = 0
    for rec in texts.to_dict("records"):
        for c in inputs.FIVE_TEXTS:
            text = rec[c] or ""
            want = " ".join(porter_stem(t.lower()) for t in split.split(text) if t)
            assert got[(rec["id"], c)] == want, (rec["id"], c)
            checked += 1
    assert checked == len(got)


def test_mapper_features_agree_with_their_parts(spark, small_dir):
    mapper = {r.id: r for r in jobs.mapper_features(spark, small_dir).collect()}
    dates = {r.id: r for r in jobs.datetime_features(spark, small_dir).collect()}
    stats = {r.id: r for r in jobs.text_stats(spark, small_dir).collect()}
    codes = defaultdict(dict)
    for r in jobs.label_encoding(spark, small_dir).collect():
        codes[r.id][r.column_name] = r.code
    assert set(mapper) == set(dates) == _all_ids(small_dir)
    for id_, m in mapper.items():
        for f in ("year", "month", "day", "quarter", "weekday", "hour", "minute"):
            assert m[f] == dates[id_][f]
        for f in ("essay_1_len", "essay_1_wc", "essay_2_len", "essay_2_wc"):
            assert m[f] == stats[id_][f]
        assert m.school_state_code == codes[id_]["school_state"]
        assert m.grade_code == codes[id_]["project_grade_category"]
        assert m.prefix_code == codes[id_]["teacher_prefix"]


def test_ngram_bag_against_python(spark, sf001):
    stems = jobs.stemmed_text(spark, sf001).toPandas()
    got = {(r.id, r.text_column, r.ngram) for r in jobs.ngram_bag(spark, sf001).collect()}
    word = regex.compile(r"[\p{L}\p{N}_]{2,}")
    present = defaultdict(dict)
    for rec in stems.to_dict("records"):
        toks = word.findall((rec["stem_text"] or "").lower())
        grams = set(toks) | {f"{a} {b}" for a, b in zip(toks, toks[1:])}
        present[rec["text_column"]][rec["id"]] = grams
    expected = set()
    for column, docs in present.items():
        df = Counter(g for grams in docs.values() for g in grams)
        vocab = set(sorted(df, key=lambda g: (-df[g], g))[:jobs.NGRAM_SIZES[column]])
        expected |= {(id_, column, g) for id_, grams in docs.items() for g in grams & vocab}
    assert got == expected

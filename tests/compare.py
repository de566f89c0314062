"""Row-set comparison of a Spark result with a reference result (order-free, float tolerant)."""

import math

import duckdb
import pandas as pd

TABLES = ["train_applications", "test_applications", "resources", "sample_submission", "stop_words", "lemma_lexicon"]


def duckdb_frame(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_key)


def assert_same_rows(spark_df, ref: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    cols = spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in ref.columns], (cols, list(ref.columns))
    ref = ref.copy()
    ref.columns = cols
    got = rows_of(spark_df.toPandas(), cols)
    exp = rows_of(ref, cols)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    bad = []
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                if not math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol):
                    bad.append((g, e))
                    break
            elif a != b:
                bad.append((g, e))
                break
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"

"""The rollup that is kept up to date against the rollup over all lines at once."""

import os

import pytest
from pyspark.sql import functions as F

from fundscope.operators.rollups import resource_rollup
from fundscope.plans import deliveries
from fundscope.sources.tables import resources


def rows(df):
    return sorted(map(str, df.collect()))


def deliver(lines, incoming, part, parts=4):
    lines.where(F.pmod(F.xxhash64("description", "quantity", "price"), F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(incoming)


def test_each_file_is_read_once(spark, small_dir, tmp_path, monkeypatch):
    incoming, root, lines = str(tmp_path / "incoming"), str(tmp_path / "root"), resources(spark, small_dir)
    read = []
    partial = deliveries.partial_rollup
    monkeypatch.setattr(deliveries, "partial_rollup", lambda df: (read.append(df.inputFiles()), partial(df))[1])
    for part in range(4):
        deliver(lines, incoming, part)
        result = deliveries.update_rollup_stage(spark, incoming, root)
    assert [len(f) for f in read] == [1] * 4 and len({f for own in read for f in own}) == 4
    assert rows(result) == rows(resource_rollup(lines).select(*result.columns))
    assert result.dtypes == resource_rollup(lines).dtypes
    again = deliveries.update_rollup_stage(spark, incoming, root)
    assert len(read) == 4 and again.inputFiles() == result.inputFiles()


def test_stopped_runs_and_repeated_deliveries(spark, sf0001, tmp_path, monkeypatch):
    incoming, root, lines = str(tmp_path / "incoming"), str(tmp_path / "root"), resources(spark, sf0001)
    deliver(lines, incoming, 0, 2)
    # The first run stops before the names of its files are stored, the second before the rollup is.
    with monkeypatch.context() as stopped, pytest.raises(RuntimeError):
        stopped.setattr(deliveries.os.path, "basename", lambda _: (_ for _ in ()).throw(RuntimeError()))
        deliveries.update_rollup_stage(spark, incoming, root)
    with monkeypatch.context() as stopped, pytest.raises(RuntimeError):
        stopped.setattr(deliveries.stage, "materialize", lambda *_: (_ for _ in ()).throw(RuntimeError()))
        deliveries.update_rollup_stage(spark, incoming, root)
    deliver(lines, incoming, 1, 2)
    file = next(f for f in sorted(os.listdir(incoming)) if f.endswith(".parquet"))
    os.makedirs(f"{incoming}/day=2")
    (tmp_path / "incoming" / "day=2" / file).write_bytes((tmp_path / "incoming" / file).read_bytes())
    result = deliveries.update_rollup_stage(spark, incoming, root)
    assert rows(result) == rows(resource_rollup(lines).select(*result.columns))


def test_no_files(spark, tmp_path):
    (tmp_path / "incoming").mkdir()
    assert deliveries.update_rollup_stage(spark, str(tmp_path / "incoming"), str(tmp_path / "root")).count() == 0

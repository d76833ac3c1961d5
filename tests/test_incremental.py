"""Upserts into partitioned tables, whole and interrupted."""

import shutil

import pytest

from shelfwise.plans import incremental
from shelfwise.sources.tables import ddl_schema

SCHEMA = ddl_schema("item STRING, amount INT, day INT")


def _upsert(spark, target, rows):
    incremental.upsert_partitions(spark.createDataFrame(rows, SCHEMA), target, ["item", "day"], ["day"], SCHEMA)


def _stored(spark, target):
    return sorted(tuple(r) for r in incremental.read_partitioned(spark, target, SCHEMA).collect())


def test_upsert_replaces_and_inserts_by_key(spark, tmp_path):
    target = str(tmp_path / "table")
    _upsert(spark, target, [("a", 1, 1), ("b", 2, 1), ("c", 3, 2)])
    _upsert(spark, target, [("a", 9, 1), ("d", 4, 3)])
    assert _stored(spark, target) == [("a", 9, 1), ("b", 2, 1), ("c", 3, 2), ("d", 4, 3)]
    assert len(list((tmp_path / "table" / "day=1").glob("*.parquet"))) == 1


def test_interrupted_upsert_is_finished_by_the_next_one(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "table")
    _upsert(spark, target, [("a", 1, 1), ("b", 2, 1), ("c", 3, 2)])

    def stop_after_deleting(*_):
        shutil.rmtree(tmp_path / "table" / "day=1")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "_replace_partitions", stop_after_deleting)
        with pytest.raises(RuntimeError, match="stopped"):
            _upsert(spark, target, [("a", 9, 1)])
    assert _stored(spark, target) == [("c", 3, 2)]
    for _ in range(2):
        _upsert(spark, target, [("c", 5, 2)])
        assert _stored(spark, target) == [("a", 9, 1), ("b", 2, 1), ("c", 5, 2)]

"""Tests for table storage: atomic writes, snapshot isolation, and upserts."""

from pathlib import Path

import pytest

from comeback.sources.tables import KeyedTable, Table
from tests.support import assert_same_rows


def make_key_value_df(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(repr, rows))} AS t(key, value)"
    )


def test_replace_preserves_existing_snapshots_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table = Table(spark, str(tmp_path))
    snapshot_df = table.replace(make_key_value_df(spark, ("007", 1)))
    table.replace(make_key_value_df(spark, ("008", 2)))
    assert_same_rows(table.read(), [("008", 2)])
    assert_same_rows(snapshot_df, [("007", 1)])
    assert [Path(version.path).is_dir() for version in table.superseded()] == [True]
    assert (tmp_path / "notes.txt").read_text() == "not ours"


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(make_key_value_df(spark, ("a", 1)), tag="good")
    with pytest.raises(Exception, match="disk on fire"):
        table.append(
            spark.range(1).selectExpr("STRING(raise_error('disk on fire'))"), tag="bad"
        )
    assert_same_rows(table.read(), [("a", 1)])
    assert table.has_written("good") and not table.has_written("bad")


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    df = make_key_value_df(spark, ("1", 1))
    table = Table(spark, str(tmp_path))
    assert_same_rows(table.replace(df, partition_by=["key"]), [("1", 1)])
    table.replace(df.limit(0), partition_by=["key"])
    assert table.read().dtypes == df.dtypes and table.read().isEmpty()


def test_read_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No table"):
        Table(spark, str(tmp_path / "absent")).read()


def test_upsert_keeps_latest_value_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_parts=3)
    expected = {}
    for changes in [{"a": 9, "b": 9}, {"a": 1}, {"c": 5, "a": 4}, {"b": 0}]:
        table.upsert(make_key_value_df(spark, *changes.items()))
        expected |= changes
        assert_same_rows(table.read(), expected.items())
    assert len(table.parts.current()) == 2

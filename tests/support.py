"""Assertion helpers and brute-force reference implementations."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pytest

from comeback.definitions import build_definition_sql
from comeback.sources import files


def connect_duckdb(data_dir):
    """Return an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(path.stem)
    return connection


def run_reference_sql(name, data_dir):
    """Run the named SQL definition in DuckDB and return the result as an Arrow table."""
    return connect_duckdb(data_dir).sql(build_definition_sql(name)).to_arrow_table()


def to_tuples(rows):
    """Convert a DataFrame, Arrow table or list of rows to a list of tuples."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if hasattr(rows, "to_pylist"):
        return [tuple(row.values()) for row in rows.to_pylist()]
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, context=""):
    """Assert that the rows match, including duplicates, ignoring order and float rounding error."""
    actual = sorted(to_tuples(actual), key=_row_sort_key)
    expected = sorted(to_tuples(expected), key=_row_sort_key)
    assert len(actual) == len(expected), context
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} is not {expected_row} {context}"


def assert_matches_reference_sql(result_df, name, data_dir):
    expected = run_reference_sql(name, data_dir)
    actual = result_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected, f"in {data_dir}")


def pairwise_auc(scores, labels):
    """Compute ROC AUC by comparing every positive row with every negative row."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    score_diffs = scores[labels == 1, np.newaxis] - scores[labels == 0]
    return (np.sign(score_diffs).mean() + 1) / 2 if score_diffs.size else None


def mean_log_loss(probabilities, labels):
    probabilities = np.asarray(probabilities)
    return -np.log(
        np.where(np.asarray(labels) == 1, probabilities, 1 - probabilities)
    ).mean()


@contextmanager
def crash_before_commit(table, write_number=1):
    """Inject a failure between a write to `table` and its commit, and expect the block to raise."""
    original_write_text = files.write_text

    def fail_on_commit_marker(spark, path, text):
        if f"/{table}/_commits/{write_number:010d}." in path:
            raise OSError("stopped by the test")
        original_write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by"
    ):
        patch.setattr(files, "write_text", fail_on_commit_marker)
        yield


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _row_sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(found, wanted):
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted

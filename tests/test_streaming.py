"""Streaming jobs match batch results regardless of arrival order and recover from failures."""

import os
import random
from pathlib import Path

import pytest

from comeback.jobs import JOBS
from comeback.sources.tables import Table, UpsertTable
from tests.shops import (
    DAY,
    START_TIME,
    make_messy_tables,
    epoch_to_datetime,
    make_return_purchase,
    write,
)
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    crash_before_commit,
)

# Streaming job name -> (input tables, output table).
STREAMS = {
    "stream_daily_conversion": (["web_sessions"], "totals"),
    "stream_return_buyer_labels": (["web_sessions"], "totals"),
    "stream_product_revenue": (["product_log"], "totals"),
    "stream_checkout_progress": (["hit_log"], "totals"),
    "stream_score_outcomes": (["outside_scores", "web_sessions"], "outcomes"),
}


def write_input_batch(data_dir, input_tables, batch_index, num_batches):
    """Write one shuffled batch of the messy tables, so that duplicates can span batches."""
    tables = make_messy_tables()
    shuffled = {
        name: random.Random(3).sample(tables[name], len(tables[name]))
        for name in input_tables
    }
    return write(
        data_dir,
        **{name: rows[batch_index::num_batches] for name, rows in shuffled.items()},
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_after_failed_commit_and_processes_new_files(
    spark, tmp_path, name
):
    (input_tables, output_table), output_dir = STREAMS[name], str(tmp_path / "out")
    for batch_index in (0, 1):
        data_dir = write_input_batch(tmp_path / "in", input_tables, batch_index, 3)
    with crash_before_commit(output_table, write_number=2):
        JOBS[name](spark, data_dir, output_dir, files_per_batch=1)
    assert_matches_reference_sql(
        JOBS[name](spark, data_dir, output_dir, files_per_batch=1), name, data_dir
    )

    write_input_batch(data_dir, input_tables, 2, 3)
    assert_matches_reference_sql(
        JOBS[name](spark, data_dir, output_dir, files_per_batch=1), name, data_dir
    )
    assert len(list(Path(output_dir, output_table, "_commits").glob("0*"))) == 3


@pytest.mark.parametrize("name", ["stream_product_revenue", "stream_score_outcomes"])
def test_batch_replay_after_upsert_is_idempotent(spark, tmp_path, name):
    output_dir = str(tmp_path / "out")
    original_upsert = UpsertTable.upsert
    for batch_index in (0, 1, 0):
        data_dir = write_input_batch(tmp_path / "in", STREAMS[name][0], batch_index, 2)

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by"
    ):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        JOBS[name](spark, data_dir, output_dir, files_per_batch=1)
    assert_matches_reference_sql(
        JOBS[name](spark, data_dir, output_dir, files_per_batch=1), name, data_dir
    )


def test_stream_processes_new_file_with_old_modification_time(spark, tmp_path):
    name = "stream_return_buyer_labels"
    output_dir = str(tmp_path / "out")
    data_dir = write_input_batch(tmp_path / "in", ["web_sessions"], 0, 2)
    JOBS[name](spark, data_dir, output_dir)
    write_input_batch(data_dir, ["web_sessions"], 1, 2)
    os.utime(
        f"{data_dir}/web_sessions.parquet/part-1.parquet", (START_TIME, START_TIME)
    )
    assert_matches_reference_sql(
        JOBS[name](spark, data_dir, output_dir), name, data_dir
    )


def test_score_outcomes_batch_writes_only_changed_rows(spark, tmp_path):
    def make_score(visitor_id, day):
        scored_at = epoch_to_datetime(START_TIME + day * DAY)
        return dict(
            fullvisitorid=visitor_id,
            visitid=1,
            model="m",
            score=0.5,
            scored_at=scored_at,
        )

    name = "stream_score_outcomes"
    output_dir = str(tmp_path / "out")
    daily_scores = [make_score(f"day {day}", day) for day in range(90)]
    data_dir = write(tmp_path / "in", outside_scores=daily_scores, web_sessions=[])
    JOBS[name](spark, data_dir, output_dir)
    purchase = make_return_purchase("day 40", start=START_TIME + 50 * DAY)
    write(
        data_dir,
        outside_scores=[make_score("old", 0), make_score("new", 90)],
        web_sessions=[purchase],
    )
    assert_matches_reference_sql(
        JOBS[name](spark, data_dir, output_dir), name, data_dir
    )
    outcomes = Table(spark, f"{output_dir}/outcomes")
    changes_df = outcomes.read(outcomes.current()[:1]).select(
        "score_day", "n_scored", "n_converted"
    )
    assert_same_rows(
        changes_df, [("20170514", 1, 0), ("20170623", 0, 1), ("20170812", 1, 0)]
    )

"""Test that batch, scoring and streaming jobs treat a loaded table the same as raw inputs."""

import json

from comeback.jobs import JOBS
from comeback.sources.tables import Table
from tests.shops import (
    START_TIME,
    make_messy_tables,
    epoch_to_datetime,
    make_return_purchase,
    session,
    update,
    write,
)
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
)


def test_all_sources_load_into_one_table_and_rerun_is_incremental(spark, tmp_path):
    log_row = {
        "fullvisitorid": "logged",
        "visitid": 1,
        "hitnumber": 1,
        "hit_time": epoch_to_datetime(START_TIME),
    }
    export_lines = [
        json.dumps(make_return_purchase("logged", date="20170102")),
        "not a session",
    ]
    data_dir = write(
        tmp_path / "in",
        web_sessions=[session("given"), make_return_purchase("given", date="20170102")],
        visit_log=[log_row | {"date": "20170101", "newvisits": 1}],
        hit_log=[log_row | {"action_type": "5"}],
        product_log=[],
        session_exports=[
            {
                "line_id": n,
                "received_at": epoch_to_datetime(START_TIME),
                "payload": line,
            }
            for n, line in enumerate(export_lines)
        ],
        session_updates=[update(1, 0, session("given", 2, "20170103", newvisits=None))],
        outside_scores=[
            {
                "fullvisitorid": visitor,
                "visitid": 1,
                "model": "m",
                "score": score,
                "scored_at": epoch_to_datetime(0),
            }
            for visitor, score in [("given", 0.2), ("logged", 0.7)]
        ],
    )
    unchanged_rows = [("stream_daily_conversion", "20170101", 2, 0, 0.0)]
    job = JOBS["run_on_loaded_sessions"]
    assert_same_rows(
        job(spark, data_dir, str(tmp_path / "out")),
        [
            *unchanged_rows,
            ("stream_daily_conversion", "20170102", 1, 1, 1.0),
            ("stream_daily_conversion", "20170103", 1, 0, 0.0),
            ("conversion_rate", "all", 2, 1, 0.5),
            ("evaluate_scores", "m", 2, 1, 1.0),
            ("session_features", "train", 2, 1, 2.5),
        ],
    )

    write(
        data_dir,
        session_updates=[update(2, 1, make_return_purchase("given", date="20170102"))],
    )
    assert_same_rows(
        job(spark, data_dir, str(tmp_path / "out")),
        [
            *unchanged_rows,
            ("stream_daily_conversion", "20170102", 2, 2, 1.0),
            ("conversion_rate", "all", 2, 2, 1.0),
            ("evaluate_scores", "m", 2, 2, None),
            ("session_features", "train", 2, 2, 2.5),
        ],
    )
    assert Table(spark, f"{tmp_path}/out/web_sessions").next_number() == 2


def test_two_source_stream_runs_on_merged_sessions(spark, messy_shop, tmp_path):
    JOBS["merge_session_updates"](spark, messy_shop, str(tmp_path / "merged"))
    reference_dir = write(
        tmp_path / "plain",
        web_sessions=run_reference_sql("updated_sessions", messy_shop).to_pylist(),
        outside_scores=make_messy_tables()["outside_scores"],
    )
    outcomes_df = JOBS["stream_score_outcomes"](spark, str(tmp_path / "merged"))
    assert_matches_reference_sql(outcomes_df, "stream_score_outcomes", reference_dir)

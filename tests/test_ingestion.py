"""Test log and export loads and update merges: stored rows, rejected records and idempotency."""

import json
import random
from pathlib import Path

import pytest

from comeback.plans.datasets.labelling import refresh_labels
from comeback.plans.ingestion.loads import (
    load_session_exports,
    load_sessions,
    merge_session_updates,
    scan_sessions,
)
from comeback.sources.inputs import read_input
from comeback.sources.schemas import SESSION_SCHEMA
from comeback.sources.sessions import read_sessions, open_session_table
from comeback.sources.tables import KeyedTable, Table
from tests.shops import (
    START_TIME,
    hit,
    make_messy_tables,
    epoch_to_datetime,
    product,
    make_return_purchase,
    session,
    update,
    write,
)
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    run_reference_sql,
    crash_before_commit,
    to_tuples,
)


def test_load_nests_logs_in_order_and_quarantines_orphans(spark, tmp_path):
    def make_log_row(visit, hit_number, **fields):
        key = {"fullvisitorid": "007", "visitid": visit, "hitnumber": hit_number}
        return key | {"hit_time": epoch_to_datetime(START_TIME)} | fields

    data_dir = write(
        tmp_path / "in",
        visit_log=[
            make_log_row(visit, None, date="", source="s") for visit in (1, 1, 2)
        ],
        hit_log=[
            make_log_row(1, 10, action_type="6"),
            *[make_log_row(1, 2), make_log_row(9, 1)] * 2,
        ],
        product_log=[
            make_log_row(1, 10, linenumber=11, **product("a")),
            make_log_row(1, 10, linenumber=2, **product("z")),
            make_log_row(1, 3, linenumber=1, **product("no hit")),
            make_log_row(9, 1, linenumber=1, **product("no visit")),
        ],
    )
    out_dir = str(tmp_path / "out")
    load_sessions(spark, data_dir, out_dir)
    load_sessions(spark, data_dir, out_dir)

    stored_df = Table(spark, f"{out_dir}/web_sessions").read()
    assert stored_df.schema == SESSION_SCHEMA
    first, second = stored_df.orderBy("visitid").toArrow().to_pylist()
    assert first["hits"] == [hit(None), hit("6", [product("z"), product("a")])]
    assert (second["hits"], second["date"], second["trafficsource"]["source"]) == (
        [],
        "",
        "s",
    )
    assert_same_rows(
        Table(spark, f"{out_dir}/orphan_hits").read().select("visitid"), [(9,)]
    )
    orphans_df = (
        Table(spark, f"{out_dir}/orphan_products").read().select("v2productname")
    )
    assert_same_rows(orphans_df, [("no hit",), ("no visit",)])


def test_downstream_jobs_can_read_loaded_sessions(spark, messy_shop, tmp_path):
    load_sessions(spark, messy_shop, str(tmp_path))
    assert_matches_reference_sql(
        scan_sessions(spark, str(tmp_path)), "load_sessions", messy_shop
    )


def make_json_line(visitor="v", visit=1, date="20170101", **fields):
    return json.dumps(
        {"fullvisitorid": visitor, "visitid": visit, "date": date, **fields}
    )


def make_export_rows(payloads, first_id=0):
    indexed_payloads = enumerate(payloads, first_id)
    return [
        {"line_id": n, "received_at": epoch_to_datetime(START_TIME), "payload": text}
        for n, text in indexed_payloads
    ]


# Synthetic test data; most lines are intentionally corrupted.
LINES_WITH_EXPECTED_STATUS = [
    (make_json_line(), "loaded"),
    (f" \t{make_json_line(tracker={'flags': [1]})}\r\n", "repeat"),
    (make_json_line(date="20170102"), "loaded"),
    (
        make_json_line("empty", hits=[None, {}, {"product": [None]}], totals=None),
        "loaded",
    ),
    (make_json_line("envelope", unreadable="x", seal=1, content=[]), "loaded"),
    (make_json_line(None), "no_key"),
    (make_json_line(visit=None, date="x"), "no_key"),
    ("{}", "no_key"),
    *(
        (make_json_line(date=date), "bad_date")
        for date in (None, "", "20170231", "2017-03-05", "20170101\n")
    ),
    *(
        (text, "malformed")
        for text in (None, "", " ", "null", "7", '"text"', "worker stalled")
    ),
    *(
        (make_json_line() + suffix, "malformed")
        for suffix in (
            " x",
            "}",
            "]",
            ",",
            make_json_line(),
            f",{make_json_line()}",
            "]}",
        )
    ),
    (make_json_line()[:-1], "malformed"),
    (f"[{make_json_line()}]", "malformed"),
    (make_json_line().replace('"', "'"), "malformed"),
    *(
        (make_json_line(visit=visit), "malformed")
        for visit in ("1", "", 1.5, True, [1], 2**70)
    ),
    *(
        (make_json_line(totals=totals), "malformed")
        for totals in ("", "none", [], {"pageviews": "many"})
    ),
    *(
        (make_json_line(hits=hits), "malformed")
        for hits in ("", "omitted", {}, [3], [{"product": "x"}])
    ),
    (make_json_line(hits=[{"product": [{"productquantity": "two"}]}]), "malformed"),
]


def test_export_lines_get_first_matching_status(spark, tmp_path):
    payloads = [payload for payload, _ in LINES_WITH_EXPECTED_STATUS]
    data_dir = write(tmp_path / "in", session_exports=make_export_rows(payloads))
    out_dir = str(tmp_path / "out")
    report = sorted(to_tuples(load_session_exports(spark, data_dir, out_dir)))
    assert [(payloads[row[0]], row[1]) for row in report] == LINES_WITH_EXPECTED_STATUS
    assert {row[2:] for row in report if row[1] == "malformed"} == {(None,) * 6}
    rejected_df = (
        Table(spark, f"{out_dir}/refused_lines").read().select("payload", "status")
    )
    assert_same_rows(
        rejected_df, [row for row in LINES_WITH_EXPECTED_STATUS if row[1] != "loaded"]
    )


def test_exported_sessions_round_trip(spark, tmp_path):
    sessions = [
        visit | {"fullvisitorid": "v", "visitid": visit_id, "date": "20170101"}
        for visit_id, visit in enumerate(make_messy_tables()["web_sessions"])
    ]
    data_dir = write(
        tmp_path / "in", session_exports=make_export_rows(map(json.dumps, sessions))
    )
    report_df = load_session_exports(spark, data_dir, str(tmp_path / "out")).orderBy(
        "line_id"
    )
    stored_df = read_sessions(spark, str(tmp_path / "out")).orderBy("visitid")
    assert stored_df.toArrow().to_pylist() == sessions

    for row, visit in zip(report_df.collect(), sessions, strict=True):
        hits = visit["hits"] or []
        products = [entry for h in hits if h for entry in h["product"] or [] if entry]
        revenues = [
            micros
            for entry in products
            if (micros := entry["localproductrevenue"]) is not None
        ]
        assert (row.n_hits, row.revenue_micros) == (
            len(hits),
            sum(revenues) if revenues else None,
        )
        assert row.country == (visit["geonetwork"] or {}).get("country")


@pytest.mark.parametrize("failing_table", ["web_sessions", "refused_lines"])
def test_export_load_resumes_after_crash_and_ingests_new_lines(
    spark, tmp_path, failing_table
):
    data_dir = write(
        tmp_path / "in",
        session_exports=make_export_rows(
            [make_json_line("a"), make_json_line("a"), "junk"]
        ),
    )
    out_dir = str(tmp_path / "out")
    with crash_before_commit(failing_table):
        load_session_exports(spark, data_dir, out_dir)
    write(
        data_dir,
        session_exports=make_export_rows(
            [make_json_line("a"), make_json_line("b")], first_id=3
        ),
    )
    for _ in range(2):
        statuses_df = load_session_exports(spark, data_dir, out_dir).select(
            "line_id", "status"
        )
        assert_same_rows(
            statuses_df,
            enumerate(["loaded", "repeat", "malformed", "repeat", "loaded"]),
        )


def test_load_rejects_table_it_does_not_own(spark, messy_shop, tmp_path):
    data_dir = write(
        tmp_path,
        session_exports=make_export_rows([make_json_line()]),
        session_updates=[],
    )
    load_sessions(spark, messy_shop, data_dir)
    with pytest.raises(ValueError, match="written by another job"):
        load_session_exports(spark, data_dir, data_dir)
    with pytest.raises(ValueError, match="other than the data folder"):
        merge_session_updates(spark, data_dir, f"{data_dir}/")


def test_merge_is_independent_of_update_batching_and_order(spark, tmp_path):
    tables = make_messy_tables()
    shuffled_updates = random.Random(1).sample(
        tables["session_updates"], len(tables["session_updates"])
    )
    data_dir = write(tmp_path / "in", web_sessions=tables["web_sessions"])
    out_dir = str(tmp_path / "out")
    for updates, batch_size in [
        (shuffled_updates[::2], 1),
        (shuffled_updates[1::2], 10_000),
    ]:
        write(data_dir, session_updates=updates)
        totals_df = merge_session_updates(spark, data_dir, out_dir, batch_size)
        assert_matches_reference_sql(totals_df, "merge_session_updates", data_dir)

    null_key_ids = {
        (u["update_id"],)
        for u in shuffled_updates
        if None in (u["fullvisitorid"], u["visitid"])
    }
    quarantined_df = (
        Table(spark, f"{out_dir}/keyless_updates").read().select("update_id")
    )
    assert_same_rows(quarantined_df, null_key_ids)
    expected = run_reference_sql("updated_sessions", data_dir).select(
        SESSION_SCHEMA.names
    )
    assert_same_rows(read_sessions(spark, out_dir), expected)


def test_late_stale_update_is_ignored_after_compaction(spark, tmp_path):
    data_dir = write(
        tmp_path / "in",
        web_sessions=[session("a", pageviews=0), session("b", pageviews=0)] * 2,
        session_updates=[
            update(day, day, session("a", pageviews=day)) for day in (1, 2, 3)
        ],
    )
    table = open_session_table(spark, str(tmp_path / "out"))
    table.updates.max_parts = 2
    table.base.replace(read_sessions(spark, data_dir))
    for day, latest_day in [(2, 2), (1, 2), (3, 3)]:
        table.apply(
            read_input(spark, data_dir, "session_updates").filter(f"update_id = {day}")
        )
        assert len(table.updates.parts.current()) == 1 and table.base.next_number() == 2
        stored_df = table.read().select("fullvisitorid", "totals.pageviews")
        assert_same_rows(stored_df, [("a", latest_day), ("b", 0), ("b", 0)])
    assert len(table.updates.parts.sources()) == 3


def test_merge_is_incremental_and_preserves_earlier_updates(spark, tmp_path):
    def count_rows_per_part(table):
        return [table.read([version]).count() for version in reversed(table.current())]

    nightly_updates = [
        update(day, day, session("a", day, transactions=1)) for day in range(30)
    ]
    sessions = [session("a"), session("b")]
    data_dir = write(
        tmp_path / "in", web_sessions=sessions, session_updates=nightly_updates
    )
    out_dir = str(tmp_path / "out")
    merge_session_updates(spark, data_dir, out_dir)
    write(
        data_dir,
        web_sessions=[session("c")],
        session_updates=[update(30, 30, session("d"))],
    )
    Path(data_dir, "session_updates.parquet", "part-0.parquet").unlink()
    assert_same_rows(
        merge_session_updates(spark, data_dir, out_dir),
        [("20170101", 33, 31, 33, 30, 0)],
    )
    table = open_session_table(spark, out_dir)
    assert count_rows_per_part(table.base) == [2, 1]
    assert count_rows_per_part(table.updates.parts) == [15, 15, 1]


def test_merge_applies_each_batch_exactly_once_after_crash(spark, messy_shop, tmp_path):
    with crash_before_commit("web_sessions_updates", write_number=2):
        merge_session_updates(spark, messy_shop, str(tmp_path), deliveries_per_batch=1)
    for _ in range(2):
        totals_df = merge_session_updates(
            spark, messy_shop, str(tmp_path), deliveries_per_batch=1
        )
        assert_matches_reference_sql(totals_df, "merge_session_updates", messy_shop)
        assert len(Table(spark, f"{tmp_path}/web_sessions_updates").current()) == 4


def test_label_refresh_flips_labels_both_ways_and_is_idempotent(spark, tmp_path):
    data_dir = write(
        tmp_path / "in",
        web_sessions=[
            session("rises"),
            make_return_purchase("falls"),
            make_return_purchase("holds"),
            make_return_purchase("holds", None),
        ],
        session_updates=[
            update(1, 0, make_return_purchase("rises")),
            update(9, 0, make_return_purchase("falls")),
            update(2, 1, make_return_purchase("falls", transactions=None)),
            update(3, 0, make_return_purchase("holds", transactions=0)),
            update(4, 0, session("new")),
        ],
    )
    out_dir = str(tmp_path / "out")
    expected_changes = [("rises", 0, 1), ("falls", 1, 0), ("new", None, 0)]
    for _ in range(2):
        assert_same_rows(refresh_labels(spark, data_dir, out_dir), expected_changes)
    labels_table = KeyedTable(spark, f"{out_dir}/labels", ["fullvisitorid"])
    assert_same_rows(
        labels_table.read(), [("rises", 1), ("falls", 0), ("holds", 1), ("new", 0)]
    )
    assert len(labels_table.parts.current()) == 2

    write(
        data_dir,
        session_updates=[
            update(5, 2, make_return_purchase("rises", transactions=None))
        ],
    )
    assert_same_rows(refresh_labels(spark, data_dir, out_dir), expected_changes[1:])
    assert_same_rows(
        labels_table.read(), [("rises", 0), ("falls", 0), ("holds", 1), ("new", 0)]
    )

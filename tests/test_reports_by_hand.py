"""Tests comparing reports on a synthetic three-visitor dataset with hand-computed values."""

import pytest

from comeback.jobs import JOBS
from tests.shops import (
    DAY,
    hit,
    epoch_to_datetime,
    product,
    make_return_purchase,
    session,
    write,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a named report on the three-visitor dataset.

    Ann browses, then purchases on a return visit. Bob purchases on his first visit and again
    in May. Cy visits in May without purchasing.
    """

    def make_purchase_hits(micros):
        return [hit("6", [product("mug", micros=micros)])]

    sessions = [
        session("ann", 1, "20170130", start=0, hits=["2", "3"], channel="Social"),
        session("ann", 2, "20170131", start=DAY, newvisits=None),
        *[
            make_return_purchase(
                "ann", 3, "20170202", start=3 * DAY - 1, hits=make_purchase_hits(5)
            )
        ]
        * 2,
        session(
            "bob",
            1,
            "20170101",
            start=0,
            hits=make_purchase_hits(7),
            transactions=1,
            timeonsite=59,
        ),
        make_return_purchase(
            "bob",
            2,
            "20170501",
            start=120 * DAY,
            hits=make_purchase_hits(11),
            channel="Mail",
        ),
        session("cy", 1, "20170502", hits=["3", "9"], device="mobile", timeonsite=60),
    ]
    scores = [
        dict(
            fullvisitorid=visitor,
            visitid=1,
            model="m",
            score=score,
            scored_at=epoch_to_datetime(0),
        )
        for visitor, score in [
            ("ann", 0.9),
            ("bob", 0.4),
            ("cy", 0.4),
            ("stranger", 1.0),
        ]
    ]
    data_dir = write(
        tmp_path_factory.mktemp("three"), web_sessions=sessions, outside_scores=scores
    )
    return lambda name: JOBS[name](spark, data_dir)


def test_checkout_funnel(report):
    assert_same_rows(
        report("checkout_funnel").filter("stage >= 3"),
        [
            ("desktop", 3, 2, 1, 1, 1.0),
            ("desktop", 4, 1, 0, 0, 0.5),
            ("desktop", 5, 1, 0, 0, 1.0),
            ("desktop", 6, 1, 1, 1, 1.0),
            ("mobile", 3, 1, 1, 0, 1.0),
            ("mobile", 4, 0, 0, 0, 0.0),
            ("mobile", 5, 0, 0, 0, None),
            ("mobile", 6, 0, 0, 0, None),
        ],
    )


def test_first_visit_cohorts(report):
    months = [(0, 2, 1, 0, 0.0), (1, 2, 1, 1, 0.5), (4, 2, 1, 1, 0.5)]
    assert_same_rows(
        report("first_visit_cohorts"), [("201701", *month) for month in months]
    )


def test_days_to_return_purchase(report):
    assert_same_rows(
        report("days_to_return_purchase"), [(2, 1, 0.5, 1.0), (120, 1, 1.0, 0.0)]
    )


def test_revenue_by_first_channel(report):
    expected = [("Social", "Direct", 1, 2, 10), ("Direct", "Mail", 1, 1, 11)]
    assert_same_rows(report("revenue_by_first_channel"), expected)


def test_conversion_by_segment(report):
    assert_same_rows(
        report("conversion_by_segment").filter("grouped_by IN ('---', 'm--', '-cd')"),
        [
            ("---", None, None, None, 3, 2, 2 / 3),
            ("m--", "201701", None, None, 2, 1, 0.5),
            ("m--", "201702", None, None, 1, 1, 1.0),
            ("m--", "201705", None, None, 2, 1, 0.5),
            ("-cd", None, "Social", "desktop", 1, 0, 0.0),
            ("-cd", None, "Direct", "desktop", 2, 2, 1.0),
            ("-cd", None, "Mail", "desktop", 1, 1, 1.0),
            ("-cd", None, "Direct", "mobile", 1, 0, 0.0),
        ],
    )


def test_feature_drift(report):
    metrics = dict.fromkeys(
        ["bounces", "pageviews", "source", "medium", "country"], (1, 0, 0.0)
    )
    metrics |= {
        "latest_ecommerce_progress": (3, 1, 1.0),
        "channelgrouping": (2, 0, 0.5),
    }
    metrics |= dict.fromkeys(["time_on_site", "devicecategory"], (2, 1, 1.0))
    expected = [(feature, "eval", *row) for feature, row in metrics.items()]
    assert_same_rows(report("feature_drift"), expected)


def test_auc_confidence_interval(report):
    (row,) = report("auc_confidence_interval").collect()
    assert row[:4] == ("m", 3, 2, 0.75) and 0 <= row.auc_low < 0.75 < row.auc_high <= 1

"""Visitor conversion rates and checkout funnel metrics."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from comeback.functions import exprs
from comeback.functions.visits import (
    ACTIONS,
    CONVERTED,
    FIRST_VISIT,
    HAS_VISIT_KEY,
    HAS_VISITOR,
    LABEL,
    VISIT_KEY,
    VISITOR_ID,
)
from comeback.operators.labels import with_label

CONVERSION_RATE_EXPR = "try_divide(total_purchasers, total_visitors) AS conversion_rate"

# Action types 0 to 6: none, list click, detail view, add to cart, remove, checkout, purchase.
CHECKOUT_STAGES = range(7)

_VISITOR_COUNT_EXPRS = (
    "count(*) AS total_visitors",
    "count_if(converted) AS total_purchasers",
)
_SEGMENT_EXPRS = {
    "month": "left(date, 6)",
    "channelgrouping": "channelgrouping",
    "devicecategory": "device.devicecategory",
}


def overall_conversion(sessions: DataFrame) -> DataFrame:
    """Compute distinct visitors, distinct purchasers and the conversion rate in a single scan."""
    return (
        sessions.filter(HAS_VISITOR)
        .groupBy(VISITOR_ID)
        .agg(expr(f"bool_or({CONVERTED}) AS converted"))
        .selectExpr(*_VISITOR_COUNT_EXPRS)
        .selectExpr("*", CONVERSION_RATE_EXPR)
    )


def segment_conversion(sessions: DataFrame) -> DataFrame:
    """Compute exact conversion rates for every grouping set of month, channel and device.

    `grouped_by` holds the initials of the grouping columns, with '-' for those rolled up. Most
    visitors appear in only one segment and cannot be double-counted, so their ids are nulled and
    they are pre-aggregated. Only multi-segment visitors keep their id in the eight grouping sets.
    """
    visitor_segments = (
        sessions.filter(HAS_VISITOR)
        .groupBy(
            VISITOR_ID,
            *exprs(*(f"{sql} AS {name}" for name, sql in _SEGMENT_EXPRS.items())),
        )
        .agg(expr(f"bool_or({CONVERTED}) AS converted"))
    )
    multi_segment_id = f"IF(count(*) OVER (PARTITION BY {VISITOR_ID}) > 1, {VISITOR_ID}, NULL) AS roamer"
    grouping_sets = [
        ["roamer", *fields]
        for size in range(len(_SEGMENT_EXPRS) + 1)
        for fields in combinations(_SEGMENT_EXPRS, size)
    ]
    initials = ", ".join(
        f"IF(grouping({name}) = 0, '{name[0]}', '-')" for name in _SEGMENT_EXPRS
    )
    total_cols = ("total_visitors", "total_purchasers")
    distinct_counts = (
        f"IF(roamer IS NULL, sum({col}), max({col})) AS {col}" for col in total_cols
    )
    return (
        visitor_segments.selectExpr("*", multi_segment_id)
        .groupBy("roamer", *_SEGMENT_EXPRS)
        .agg(*exprs(*_VISITOR_COUNT_EXPRS))
        .groupingSets(grouping_sets, "roamer", *_SEGMENT_EXPRS)
        .agg(*exprs(f"concat({initials}) AS grouped_by", *distinct_counts))
        .groupBy("grouped_by", *_SEGMENT_EXPRS)
        .agg(*exprs(*(f"sum({col}) AS {col}" for col in total_cols)))
        .selectExpr("*", CONVERSION_RATE_EXPR)
    )


def first_visit_funnel(sessions: DataFrame) -> DataFrame:
    """Count first visits, drop-offs and drop-offs that later buy, per device and checkout stage."""
    stage_codes = ", ".join(f"'{stage}'" for stage in CHECKOUT_STAGES)
    progress = f"CAST(array_max(filter({ACTIONS}, action -> action IN ({stage_codes}))) AS BIGINT)"
    visits = (
        sessions.filter(f"{FIRST_VISIT} AND {HAS_VISIT_KEY}")
        .selectExpr(*VISIT_KEY, "device.devicecategory", f"{progress} AS progress")
        .groupBy(*VISIT_KEY, "devicecategory")
        .agg(expr("max(progress) AS progress"))
        .filter("progress IS NOT NULL")
    )
    exit_counts = (
        with_label(visits, sessions)
        .groupBy("devicecategory", "progress")
        .agg(*exprs("count(*) AS visits", f"sum({LABEL}) AS buyers"))
    )
    return (
        exit_counts.selectExpr(
            "*", f"explode(sequence(0L, {CHECKOUT_STAGES[-1]}L)) AS stage"
        )
        .groupBy("devicecategory", "stage")
        .agg(
            *exprs(
                "sum(IF(progress >= stage, visits, 0)) AS n_reached",
                "sum(IF(progress = stage, visits, 0)) AS n_stopped",
                "sum(IF(progress = stage, buyers, 0)) AS n_return_buyers",
                "sum(IF(stage > 0 AND progress >= stage - 1, visits, 0)) AS n_before",
            )
        )
        .withColumn("step_rate", expr("try_divide(n_reached, n_before)"))
        .drop("n_before")
    )

"""Labels indicating whether a visitor makes a purchase on a return visit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from comeback.functions import exprs
from comeback.functions.dates import SECONDS_PER_DAY, floor_div
from comeback.functions.visits import (
    FIRST_VISIT,
    HAS_VISITOR,
    HAS_VISITOR_AND_TIME,
    LABEL,
    RETURN_PURCHASE,
    VISITOR_ID,
)
from comeback.operators.joins import (
    broadcast_if_small,
    materialize_for_joins,
    lookup_join,
)

HORIZON_DAYS = 30


def compute_visitor_labels(sessions: DataFrame) -> DataFrame:
    """Label each visitor id, including null: 1 if any return visit has a purchase, otherwise 0.

    The label uses all given sessions, so it looks ahead of any training period, and recent visitors
    have had less time to return. `compute_horizon_labels` uses a fixed window for every visitor.
    """
    return sessions.groupBy(VISITOR_ID).agg(
        expr(f"max(IF({RETURN_PURCHASE}, 1L, 0L)) AS {LABEL}")
    )


def select_return_buyers(sessions: DataFrame) -> DataFrame:
    """Return the distinct ids of visitors with label 1."""
    return (
        sessions.filter(f"{HAS_VISITOR} AND {RETURN_PURCHASE}")
        .select(VISITOR_ID)
        .distinct()
    )


def build_buyer_labels(sessions: DataFrame) -> DataFrame:
    """Build the label lookup table of return buyers for reuse across joins."""
    return _with_positive_label(materialize_for_joins(select_return_buyers(sessions)))


def with_label(
    rows: DataFrame, sessions: DataFrame, buyers: DataFrame | None = None
) -> DataFrame:
    """Add each row's visitor label by joining the small set of buyers and defaulting to 0.

    Pass the result of `build_buyer_labels` as `buyers` to reuse it across several DataFrames.
    """
    if buyers is None:
        buyers = _with_positive_label(
            broadcast_if_small(select_return_buyers(sessions))
        )
    return lookup_join(rows, buyers, [VISITOR_ID]).fillna({LABEL: 0})


def _with_positive_label(visitors: DataFrame) -> DataFrame:
    return visitors.selectExpr(VISITOR_ID, f"1L AS {LABEL}")


def label_counts(labels: DataFrame) -> DataFrame:
    """Count non-null visitor ids per label."""
    counts = labels.groupBy(LABEL).agg(expr(f"count({VISITOR_ID}) AS total_visitors"))
    return counts.select("total_visitors", LABEL)


def label_rate(labels: DataFrame) -> DataFrame:
    """Compute the share and odds of return buyers among visitors with a non-null id."""
    return (
        labels.filter(HAS_VISITOR)
        .selectExpr(
            "count(*) AS total_visitors", f"count_if({LABEL} = 1) AS return_buyers"
        )
        .selectExpr(
            "*",
            "try_divide(return_buyers, total_visitors) AS share",
            "try_divide(return_buyers, total_visitors - return_buyers) AS odds",
        )
    )


def return_purchase_times(sessions: DataFrame) -> DataFrame:
    """Select the visitor id and `purchase_time` of each return purchase where both are non-null."""
    purchases = sessions.filter(f"{HAS_VISITOR_AND_TIME} AND {RETURN_PURCHASE}")
    return purchases.selectExpr(VISITOR_ID, "visitstarttime AS purchase_time")


def with_purchase_within(
    rows: DataFrame, start_col: str, purchases: DataFrame, horizon_seconds: int
) -> DataFrame:
    """Add `converted`: whether the visitor purchases within `horizon_seconds` after `start_col`.

    To avoid joining each row to all of its visitor's purchases, time is bucketed into periods as
    long as the horizon. A horizon spans the end of one period and the start of the next, so it is
    enough to check the last purchase of the former and the first purchase of the latter.
    """
    period = floor_div("purchase_time", horizon_seconds)
    purchase_bounds = (
        purchases.selectExpr(
            "*", f"posexplode(array({period}, {period} - 1)) AS (ahead, _period)"
        )
        .groupBy(VISITOR_ID, "_period")
        .agg(
            *exprs(
                "max(purchase_time) FILTER (WHERE ahead = 0) AS _last",
                "min(purchase_time) FILTER (WHERE ahead = 1) AS _next",
            )
        )
    )
    bucketed = rows.withColumn("_period", expr(floor_div(start_col, horizon_seconds)))
    is_converted = f"coalesce(_last > {start_col} OR _next - {start_col} <= {horizon_seconds}, false)"
    joined = lookup_join(
        bucketed, broadcast_if_small(purchase_bounds), [VISITOR_ID, "_period"]
    )
    return joined.selectExpr(*rows.columns, f"{is_converted} AS converted")


def compute_horizon_labels(sessions: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Label visitors by whether they make a return purchase within `days` of their first visit.

    The label is null (right-censored) if the visitor has not purchased and the data ends before
    their horizon does.
    """
    horizon = days * SECONDS_PER_DAY
    valid_sessions = sessions.filter(HAS_VISITOR_AND_TIME)
    visitors = (
        valid_sessions.filter(f"{FIRST_VISIT} OR {RETURN_PURCHASE}")
        .groupBy(VISITOR_ID)
        .agg(
            *exprs(
                f"min(visitstarttime) FILTER (WHERE {FIRST_VISIT}) AS first_start",
                f"max(IF({RETURN_PURCHASE}, 1L, 0L)) AS label_ever",
            )
        )
        .filter("first_start IS NOT NULL")
    )
    label_expr = f"CASE WHEN converted THEN 1L WHEN data_end - first_start >= {horizon} THEN 0L END"
    return (
        with_purchase_within(
            visitors, "first_start", return_purchase_times(sessions), horizon
        )
        .withColumn(
            "data_end", valid_sessions.selectExpr("max(visitstarttime)").scalar()
        )
        .selectExpr(
            VISITOR_ID, "first_start", "label_ever", f"{label_expr} AS label_{days}d"
        )
    )

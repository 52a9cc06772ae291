"""Apply corrected and late-arriving visits to sessions and labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from comeback.functions import exprs
from comeback.functions.visits import (
    HAS_VISIT_KEY,
    HAS_VISITOR,
    HIT_COUNT,
    LABEL,
    RETURN_PURCHASE,
    REVENUE_MICROS,
    VISIT_KEY,
    VISITOR_ID,
)

# When a visit has multiple updates, the one with the highest version takes precedence.
UPDATE_VERSION_COLUMNS = ["received_at", "update_id"]

# The columns that `compute_daily_totals` requires from a versioned session.
SESSION_MEASURES = (
    *VISIT_KEY,
    *UPDATE_VERSION_COLUMNS,
    "date",
    f"{HIT_COUNT} AS n_hits",
    "totals.transactions",
    f"{REVENUE_MICROS} AS revenue_micros",
)


def with_null_update_version(sessions: DataFrame) -> DataFrame:
    """Align sessions with the update schema by adding null version columns (never updated)."""
    return sessions.selectExpr(
        "CAST(NULL AS BIGINT) AS update_id",
        "CAST(NULL AS TIMESTAMP) AS received_at",
        "*",
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each visit, dropping updates with an incomplete key."""
    columns = ", ".join(updates.columns)
    latest = expr(
        f"max_by(struct({columns}), struct({', '.join(UPDATE_VERSION_COLUMNS)})) AS latest"
    )
    return (
        updates.filter(HAS_VISIT_KEY)
        .groupBy(*VISIT_KEY)
        .agg(latest)
        .selectExpr("latest.*")
    )


def compute_daily_totals(measures: DataFrame) -> DataFrame:
    """Compute control totals per `date` from the `SESSION_MEASURES` of versioned sessions."""
    return measures.groupBy("date").agg(
        *exprs(
            "count(*) AS n_sessions",
            "count(update_id) AS n_updated",
            "sum(n_hits) AS n_hits",
            "coalesce(sum(transactions), 0) AS transactions",
            "coalesce(sum(revenue_micros), 0) AS revenue_micros",
        )
    )


def recompute_labels(sessions: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute each visitor's `new_label` after applying the updates to the sessions.

    Only visitors with an update are relabelled. Only sessions with a return purchase are read,
    since no other session can produce a positive label.
    """
    latest_updates = get_latest_updates(
        updates.selectExpr(
            *VISIT_KEY,
            *UPDATE_VERSION_COLUMNS,
            f"IF({RETURN_PURCHASE}, 1L, 0L) AS bought",
        )
    )
    remaining_buyers = (
        sessions.filter(f"{HAS_VISITOR} AND {RETURN_PURCHASE}")
        .select(*VISIT_KEY)
        .distinct()
        .join(latest_updates, VISIT_KEY, "left_anti")
        .selectExpr(VISITOR_ID, "1L AS bought_before")
        .distinct()
    )
    return (
        latest_updates.groupBy(VISITOR_ID)
        .agg(expr("max(bought) AS bought"))
        .join(remaining_buyers, VISITOR_ID, "left")
        .selectExpr(VISITOR_ID, "greatest(bought, bought_before) AS new_label")
    )


def find_label_changes(old_labels: DataFrame, new_labels: DataFrame) -> DataFrame:
    """Return the labels from `recompute_labels` that are missing or different in `old_labels`."""
    joined = new_labels.join(old_labels, VISITOR_ID, "left")
    changed = joined.filter(f"{LABEL} IS DISTINCT FROM new_label")
    return changed.selectExpr(VISITOR_ID, f"{LABEL} AS old_label", "new_label")

"""Point-in-time feature rows for backtesting a model without look-ahead bias."""

from calendar import monthrange
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from comeback.functions import exprs
from comeback.functions.visits import HAS_VISITOR, LABEL, RETURN_PURCHASE, VISITOR_ID
from comeback.operators.features import (
    DEDUP_FEATURES,
    PROGRESS,
    SESSION_ID,
    session_id_sql,
    extract_visit_features,
)
from comeback.operators.joins import broadcast_if_small, lookup_join
from comeback.sources.workspace import stage_as_parquet

# Sentinel for a visit with null progress, so that a null aggregate means no matching visit.
_NO_PROGRESS = -1


class Fold(NamedTuple):
    """The train/test split for one month.

    `train` has earlier rows, labeled as of the start of the month. `test` has the month's rows
    with their final labels.
    """

    train: DataFrame
    test: DataFrame


def build_monthly_folds(
    sessions_df: DataFrame, start_date: str, months: Sequence[str]
) -> dict[str, Fold]:
    """Build a fold for each yyyyMM month, with training data starting at `start_date`.

    Which rows are duplicates differs between folds. A single aggregation deduplicates all folds by
    computing each group's maximum progress separately for every month, split and label.
    """
    split_conditions = {}
    for month in months:
        start, end = _month_date_range(month)
        split_conditions[f"train_{month}"] = (
            f"date < '{start}'",
            f"buyer_since < '{start}'",
        )
        split_conditions[f"test_{month}"] = (
            f"date >= '{start}' AND date <= '{end}'",
            "is_buyer",
        )
    max_progress_exprs = (
        f"max(coalesce({PROGRESS}, {_NO_PROGRESS}))"
        f" FILTER (WHERE {in_split} AND IF({is_positive}, 1, 0) = {label}) AS {name}_{label}"
        for name, (in_split, is_positive) in split_conditions.items()
        for label in (0, 1)
    )
    visits_df = _first_visits_with_label_dates(
        sessions_df, start_date, _month_date_range(max(months))[1]
    )
    deduped_df = stage_as_parquet(
        visits_df.groupBy(SESSION_ID, *DEDUP_FEATURES).agg(*exprs(*max_progress_exprs))
    )

    def select_split(name: str) -> DataFrame:
        unpivot_sql = f"stack(2, 0L, {name}_0, 1L, {name}_1) AS ({LABEL}, furthest)"
        return (
            deduped_df.selectExpr(unpivot_sql, *DEDUP_FEATURES)
            .filter("furthest IS NOT NULL")
            .selectExpr(
                LABEL,
                f"nullif(furthest, {_NO_PROGRESS}) AS {PROGRESS}",
                *DEDUP_FEATURES,
            )
        )

    return {
        month: Fold(select_split(f"train_{month}"), select_split(f"test_{month}"))
        for month in months
    }


def _month_date_range(month: str) -> tuple[str, str]:
    start = datetime.strptime(month, "%Y%m")
    return f"{start:%Y%m%d}", f"{start:%Y%m}{monthrange(start.year, start.month)[1]}"


def _first_visits_with_label_dates(
    sessions_df: DataFrame, start_date: str, end_date: str
) -> DataFrame:
    """Return first-visit features in a date range, with each visitor's buyer status.

    `buyer_since` is the date of the visitor's earliest purchase on a return visit.
    """
    buyers_df = (
        sessions_df.filter(f"{HAS_VISITOR} AND {RETURN_PURCHASE}")
        .groupBy(VISITOR_ID)
        .agg(*exprs("true AS is_buyer", "min(date) AS buyer_since"))
    )
    in_range_df = sessions_df.filter(col("date").between(start_date, end_date))
    visits_df = extract_visit_features(
        in_range_df, "date", f"{session_id_sql()} AS {SESSION_ID}"
    )
    return lookup_join(visits_df, broadcast_if_small(buyers_df), [VISITOR_ID])

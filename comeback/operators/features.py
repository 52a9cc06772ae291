"""Training, evaluation and scoring sets, built from first visits."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from comeback.functions.visits import (
    BOUNCES,
    CHECKOUT_PROGRESS,
    COUNTRY,
    FIRST_VISIT,
    HAS_HITS,
    HAS_VISIT_KEY,
    HAS_VISITOR,
    LABEL,
    TIME_ON_SITE,
    VISIT_KEY,
    VISITOR_ID,
)
from comeback.operators.labels import with_label

SESSION_ID = "unique_session_id"
PROGRESS = "latest_ecommerce_progress"

# Visit feature names, mapped to the SQL expressions that derive them from a session.
NUMERIC_FEATURES = {
    PROGRESS: CHECKOUT_PROGRESS,
    "bounces": BOUNCES,
    "time_on_site": TIME_ON_SITE,
    "pageviews": "totals.pageviews",
}
TEXT_FEATURES = {
    "source": "trafficsource.source",
    "medium": "trafficsource.medium",
    "channelgrouping": "channelgrouping",
    "devicecategory": "device.devicecategory",
    "country": COUNTRY,
}
FEATURES = NUMERIC_FEATURES | TEXT_FEATURES
BASIC_FEATURES = ("bounces", "time_on_site")
# Visits are deduplicated on id, label and these features, keeping the maximum checkout progress.
DEDUP_FEATURES = tuple(name for name in FEATURES if name != PROGRESS)

SPLITS = ("train", "eval", "score")


@dataclass(frozen=True)
class Periods:
    """Inclusive yyyyMMdd date ranges for the training, evaluation and scoring splits.

    The defaults use nine months for training, the next two for evaluation and the last for scoring.
    Dates are compared as strings so that predicate pushdown can skip Parquet files of other periods.
    """

    train: tuple[str, str] = ("20160801", "20170430")
    eval: tuple[str, str] = ("20170501", "20170630")
    score: tuple[str, str] = ("20170701", "20170801")

    def __post_init__(self):
        for start, end in astuple(self):
            if (
                not all(re.fullmatch("[0-9]{8}", day) for day in (start, end))
                or start > end
            ):
                raise ValueError(
                    f"{start!r} to {end!r} is not a period of yyyyMMdd days"
                )
        for earlier, later in pairwise(sorted(map(tuple, astuple(self)))):
            if later[0] <= earlier[1]:
                raise ValueError(f"The periods {earlier} and {later} overlap")

    def contains(self, split: str) -> str:
        """Return a SQL predicate that checks whether `date` is within the split's period."""
        start, end = getattr(self, split)
        return f"(date >= '{start}' AND date <= '{end}')"


DEFAULT_PERIODS = Periods()


def feature_exprs(names: Iterable[str] = FEATURES) -> list[str]:
    """Return the select expressions that compute the named features from a session."""
    return [f"{FEATURES[name]} AS {name}" for name in names]


def select_first_visits(
    sessions: DataFrame,
    periods: Periods = DEFAULT_PERIODS,
    splits: Sequence[str] = SPLITS,
) -> DataFrame:
    """Select the first visits dated within the given splits and add a `split` column."""
    conditions = {split: periods.contains(split) for split in splits}
    cases = " ".join(
        f"WHEN {condition} THEN '{split}'" for split, condition in conditions.items()
    )
    first_visits = sessions.filter(
        f"{FIRST_VISIT} AND ({' OR '.join(conditions.values())})"
    )
    return first_visits.selectExpr(f"CASE {cases} END AS split", "*")


def build_basic_features(
    sessions: DataFrame,
    periods: Periods = DEFAULT_PERIODS,
    splits: Sequence[str] = SPLITS[:2],
    buyers: DataFrame | None = None,
) -> DataFrame:
    """Return first-visit bounces, time on site and label, keeping duplicates and visits without hits."""
    visits = select_first_visits(sessions, periods, splits).filter(HAS_VISITOR)
    features = visits.selectExpr("split", VISITOR_ID, *feature_exprs(BASIC_FEATURES))
    return with_label(features, sessions, buyers).selectExpr(
        "split", *BASIC_FEATURES, LABEL
    )


def extract_visit_features(sessions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select the key, passthrough columns and features of first visits with a visitor id and hits."""
    visits = sessions.filter(f"{FIRST_VISIT} AND {HAS_VISITOR} AND {HAS_HITS}")
    return visits.selectExpr(*VISIT_KEY, *passthrough_cols, *feature_exprs())


def session_id_sql(separator: str = "'-'") -> str:
    """Return SQL that concatenates the visitor and visit ids, yielding null if either is null.

    `separator` is a SQL expression.
    """
    return f"concat(fullvisitorid, {separator}, CAST(visitid AS STRING))"


def build_session_features(
    sessions: DataFrame,
    periods: Periods = DEFAULT_PERIODS,
    splits: Sequence[str] = SPLITS,
    buyers: DataFrame | None = None,
) -> DataFrame:
    """Build the session id, label and all nine features for deduplicated first visits with hits.

    Session ids contain a separator only in the scoring split. In other splits, different visits can
    collide on id (see `quality.find_id_collisions`) and are merged if label and features also match.
    """
    visits = extract_visit_features(
        select_first_visits(sessions, periods, splits), "split"
    )
    return (
        with_label(visits, sessions, buyers)
        .withColumn(SESSION_ID, expr(session_id_sql("IF(split = 'score', '-', '')")))
        .groupBy("split", SESSION_ID, LABEL, *DEDUP_FEATURES)
        .agg(expr(f"max({PROGRESS}) AS {PROGRESS}"))
        .selectExpr("split", SESSION_ID, LABEL, *FEATURES)
    )


def build_scoring_features(
    sessions: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Build deduplicated feature rows for the scoring period's first visits with a non-null key."""
    return (
        extract_visit_features(
            sessions.filter(f"{HAS_VISIT_KEY} AND {periods.contains('score')}")
        )
        .groupBy(*VISIT_KEY, *DEDUP_FEATURES)
        .agg(expr(f"max({PROGRESS}) AS {PROGRESS}"))
    )


def visit_progress(sessions: DataFrame) -> DataFrame:
    """Return the furthest checkout step of each visit with hits, without exploding the hits array."""
    return (
        sessions.filter(f"{HAS_VISIT_KEY} AND {HAS_HITS}")
        .selectExpr(f"{session_id_sql()} AS {SESSION_ID}", *feature_exprs([PROGRESS]))
        .groupBy(SESSION_ID)
        .agg(expr(f"max({PROGRESS}) AS {PROGRESS}"))
    )

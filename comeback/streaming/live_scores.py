"""Streaming jobs that score incoming visitors and track conversion outcomes of live scores."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from comeback.functions import exprs
from comeback.functions.dates import SECONDS_PER_DAY, floor_div, format_day
from comeback.functions.metrics import predicted_class
from comeback.functions.visits import VISIT_KEY, VISITOR_ID
from comeback.operators.features import (
    DEFAULT_PERIODS,
    PROGRESS,
    Periods,
    extract_visit_features,
)
from comeback.operators.labels import (
    HORIZON_DAYS,
    return_purchase_times,
    with_purchase_within,
)
from comeback.operators.scores import IS_VALID_SCORE
from comeback.plans.modelling.catalog import Experiment, load_pinned_model
from comeback.sources.files import escape_glob
from comeback.sources.inputs import stream_input
from comeback.sources.sessions import stream_sessions
from comeback.sources.tables import UpsertTable
from comeback.sources.workspace import resolve_output_dir
from comeback.streaming.runner import (
    FILES_PER_BATCH,
    discard,
    run_available_now,
    upsert_stream,
    deduplicate_stream,
)


def stream_score_first_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score incoming first visits with `logistic_rich`, from the start of the scoring period.

    Appends to the Parquet directory `scores`. The stream pins a copy of the model, so all scores
    come from the same version even if the saved model is retrained between runs.
    """
    job_dir = resolve_output_dir(spark, "stream_score_first_visits", output_dir)
    experiment_factory = partial(Experiment, spark, data_dir, model_dir, periods)
    model = load_pinned_model(spark, job_dir, "logistic_rich", experiment_factory)
    sessions, job_dir = stream_sessions(spark, data_dir, job_dir, files_per_batch)
    visits = extract_visit_features(
        sessions.filter(col("date") >= periods.score[0]), "date"
    )
    columns = (
        *VISIT_KEY,
        "date",
        PROGRESS,
        "prob",
        f"{predicted_class('prob')} AS predicted",
    )
    scores = model.score(visits).selectExpr(*columns)
    run_available_now(
        scores.writeStream.format("parquet").option("path", f"{job_dir}/scores"),
        job_dir,
    )
    return spark.read.schema(scores.schema).parquet(escape_glob(f"{job_dir}/scores"))


def stream_score_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count scores followed by a return purchase within 30 days, per external model and day.

    A stream-stream join would pair every score for a shared ID with all of that ID's purchases.
    Instead, new scores and purchases are appended to the `events` table, and only the deltas are
    upserted into `outcomes`: new scores, and existing scores converted by a new purchase.
    """
    job_dir = resolve_output_dir(spark, "stream_score_outcomes", output_dir)
    valid_scores = stream_input(
        spark, data_dir, "outside_scores", files_per_batch
    ).filter(IS_VALID_SCORE)
    sessions, job_dir = stream_sessions(spark, data_dir, job_dir, files_per_batch)
    # Purchase times have second precision, so truncating score times does not affect comparisons.
    scores = valid_scores.selectExpr(
        "model", *VISIT_KEY, "score", "unix_seconds(scored_at) AS time"
    )
    purchases = return_purchase_times(sessions).withColumnRenamed(
        "purchase_time", "time"
    )
    event_stream = deduplicate_stream(
        scores.unionByName(purchases, allowMissingColumns=True)
    )
    events = UpsertTable(
        spark, f"{job_dir}/events", merge=lambda rows: rows, max_parts=512
    )

    def process_batch(batch_df: DataFrame, tag: str) -> DataFrame:
        if events.has_written(tag):
            discard(batch_df)
        else:
            new_events = batch_df.selectExpr(
                "*", f"{floor_div('time', SECONDS_PER_DAY)} AS day"
            )
            events.upsert(
                new_events.withColumn("batch", lit(tag)).sortWithinPartitions("day"),
                tag,
            )
        return _compute_outcome_deltas(
            events.read().withColumn("is_new", col("batch") == tag)
        )

    outcomes = UpsertTable(spark, f"{job_dir}/outcomes", _sum_outcomes)
    return upsert_stream(outcomes, event_stream, job_dir, process_batch).selectExpr(
        "* EXCEPT (score_sum)",
        "score_sum / n_scored AS mean_score",
        "n_converted / n_scored AS observed_rate",
    )


def _compute_outcome_deltas(events: DataFrame) -> DataFrame:
    """Compute deltas per model and day from new events, reading only the relevant days."""
    scores = events.filter("model IS NOT NULL")
    purchases = events.filter("model IS NULL")
    # Safe to collect: at most two rows per calendar day.
    new_event_days = (
        events.filter("is_new").selectExpr("day", "model IS NULL").distinct().collect()
    )
    horizon = range(HORIZON_DAYS + 1)
    lookback_days = {
        day - offset
        for day, is_purchase in new_event_days
        if is_purchase
        for offset in horizon
    }
    score_days = lookback_days | {
        day for day, is_purchase in new_event_days if not is_purchase
    }
    purchase_days = {day + offset for day in score_days for offset in horizon}

    def flag_conversions(
        rows: DataFrame, purchase_events: DataFrame, output_col: str
    ) -> DataFrame:
        purchase_times = purchase_events.selectExpr(VISITOR_ID, "time AS purchase_time")
        flagged = with_purchase_within(
            rows, "time", purchase_times, HORIZON_DAYS * SECONDS_PER_DAY
        )
        return flagged.withColumnRenamed("converted", output_col)

    candidate_scores = scores.filter(f"is_new OR {_day_filter_sql(lookback_days)}")
    affected_scores = flag_conversions(
        candidate_scores, purchases.filter("is_new"), "now"
    ).filter("is_new OR now")
    existing_purchases = purchases.filter(
        f"NOT is_new AND {_day_filter_sql(purchase_days)}"
    )
    return _sum_outcomes(
        flag_conversions(affected_scores, existing_purchases, "already").selectExpr(
            "model",
            f"{format_day('day')} AS score_day",
            "BIGINT(is_new) AS n_scored",
            "BIGINT(IF(is_new, now OR already, NOT already)) AS n_converted",
            "IF(is_new, score, 0) AS score_sum",
        )
    )


def _day_filter_sql(days: Collection[int]) -> str:
    return f"day IN ({', '.join(map(str, sorted(days)))})" if days else "false"


def _sum_outcomes(rows: DataFrame) -> DataFrame:
    sums = (
        f"sum({name}) AS {name}" for name in ("n_scored", "n_converted", "score_sum")
    )
    return rows.groupBy("model", "score_day").agg(*exprs(*sums))

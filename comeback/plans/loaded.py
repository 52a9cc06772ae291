"""End-to-end pipeline that loads all session sources into one table and runs jobs on it."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from comeback.functions import exprs
from comeback.functions.visits import LABEL
from comeback.operators.features import PROGRESS
from comeback.plans.datasets.feature_sets import session_features
from comeback.plans.exploration.reports import conversion_rate
from comeback.plans.ingestion.combining import combine_sessions
from comeback.plans.ingestion.loads import load_session_exports, load_sessions
from comeback.plans.scores.quality import evaluate_scores
from comeback.session import run_concurrently
from comeback.sources import files
from comeback.sources.inputs import find_input
from comeback.sources.sessions import read_sessions
from comeback.sources.visit_table import DELIVERIES_PER_BATCH
from comeback.sources.workspace import resolve_output_dir
from comeback.streaming.totals import stream_daily_conversion

# Output subdirectory -> (load job, input tables).
_LOADERS = {
    "logs": (load_sessions, ("visit_log", "hit_log", "product_log")),
    "exports": (load_session_exports, ("session_exports",)),
}


def run_on_loaded_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries_per_batch: int = DELIVERIES_PER_BATCH,
) -> DataFrame:
    """Load sessions, logs, exports and updates into one table, and summarize four jobs run on it.

    The output directory can then be used as any job's `data_dir`. Rejected lines and orphan rows
    are written to its `exports` and `logs` subdirectories. A rerun loads only what has changed.
    """
    job_dir = resolve_output_dir(spark, "run_on_loaded_sessions", output_dir)

    def load_source(subdir: str) -> DataFrame:
        _LOADERS[subdir][0](spark, data_dir, f"{job_dir}/{subdir}")
        return read_sessions(spark, f"{job_dir}/{subdir}")

    def fingerprint_inputs(tables: tuple[str, ...]) -> str:
        paths = (find_input(spark, data_dir, table) for table in tables)
        return files.digest(*(files.fingerprint(spark, path) for path in paths))

    extra_sources = {
        fingerprint_inputs(tables): partial(load_source, name)
        for name, (_, tables) in _LOADERS.items()
    }
    combine_sessions(spark, data_dir, job_dir, extra_sources, deliveries_per_batch)

    def summarize_features() -> DataFrame:
        by_split = session_features(spark, job_dir, f"{job_dir}/features").groupBy(
            "split"
        )
        return by_split.agg(
            *exprs("count(*)", f"count_if({LABEL} = 1)", f"avg({PROGRESS})")
        )

    jobs = {
        "conversion_rate": lambda: conversion_rate(spark, job_dir).selectExpr(
            "'all'", "*"
        ),
        "stream_daily_conversion": lambda: stream_daily_conversion(
            spark, job_dir, f"{job_dir}/days"
        ),
        "evaluate_scores": lambda: evaluate_scores(spark, job_dir).drop(
            "model_quality"
        ),
        "session_features": summarize_features,
    }
    results = zip(jobs, run_concurrently(spark, jobs.values()), strict=True)
    summaries = (result.select(lit(job), "*") for job, result in results)
    return reduce(DataFrame.union, summaries).toDF(
        "job", "item", "n_total", "n_positive", "value"
    )

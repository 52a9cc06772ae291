"""Resumable end-to-end propensity workflow, from sessions to predictions."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from comeback.models.classifier import Classifier
from comeback.models.evaluation import evaluate
from comeback.operators.conversion import overall_conversion
from comeback.operators.features import DEFAULT_PERIODS, Periods
from comeback.operators.labels import label_counts, compute_visitor_labels
from comeback.operators.products import best_sellers
from comeback.operators.roc import with_auc_gain
from comeback.plans.modelling.catalog import (
    MAIN_MODELS,
    MODELS,
    Experiment,
    build_training_set,
)
from comeback.session import run_concurrently, create_local_df
from comeback.sources.tables import Table
from comeback.sources.workspace import resolve_output_dir

_SUMMARY_SCHEMA = """
    place INT, model STRING, n_train BIGINT, n_eval BIGINT, n_scored BIGINT, roc_auc DOUBLE,
    model_quality STRING"""


def run_propensity_workflow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Explore, label, build features, train and compare three models, and score new visitors.

    Every table and model in `output_dir` is tagged with a fingerprint of its input and periods.
    A rerun reuses outputs with a matching tag and rebuilds the rest, so it resumes an interrupted
    run and refreshes stale results.
    """
    job_dir = resolve_output_dir(spark, "run_propensity_workflow", output_dir)
    run = _WorkflowRun(
        Experiment(spark, data_dir, f"{job_dir}/models", periods), job_dir
    )
    basic_summaries, session_summaries, _ = run_concurrently(
        spark,
        [
            partial(run.models, "basic_features", MAIN_MODELS[:1], predict=False),
            partial(run.models, "session_features", MAIN_MODELS[1:], predict=True),
            run.explore,
        ],
    )
    summaries = [
        (i, *summary) for i, summary in enumerate(basic_summaries + session_summaries)
    ]
    comparison_df = with_auc_gain(
        create_local_df(spark, summaries, _SUMMARY_SCHEMA), order="place"
    )
    return comparison_df.orderBy("place").drop("place")


class _WorkflowRun:
    """The workflow stages. Each reuses its stored output unless it is missing or stale."""

    def __init__(self, experiment: Experiment, job_dir: str):
        self.study = experiment
        self.folder = job_dir
        self.spark = experiment.sessions.sparkSession

    def explore(self) -> None:
        sessions_df = self.study.sessions
        self._table("conversion_rate", partial(overall_conversion, sessions_df))
        self._table("top_products", partial(best_sellers, sessions_df))
        labels_df = self._table("labels", partial(compute_visitor_labels, sessions_df))
        self._table("return_buyer_counts", partial(label_counts, labels_df))

    def models(
        self, feature_table: str, names: Sequence[str], predict: bool
    ) -> list[tuple]:
        """Build the shared feature table, then train and summarize each named model."""
        store, tag = self.study.store, self.study.identity
        build = partial(
            MODELS[names[0]].feature_rows, self.study.sessions, self.study.periods
        )
        features_df = self._table(feature_table, build, partition_by=["split"])
        pending = [name for name in names if store.folder(name).latest_tag() != tag]
        training_set = (
            build_training_set(features_df.filter("split = 'train'"))
            if pending
            else None
        )

        def train_and_summarize(name: str) -> tuple:
            if name in pending:
                recipe = MODELS[name].recipe
                self.study.keep(name, recipe.fit(training_set), recipe.describe(), tag)
            return self._summary(name, store.load(name), features_df, predict)

        return run_concurrently(
            self.spark, [partial(train_and_summarize, name) for name in names]
        )

    def _summary(
        self, name: str, model: Classifier, df: DataFrame, predict: bool
    ) -> tuple:
        eval_df = df.filter("split = 'eval'")
        scoring_df = df.filter("split = 'score'")
        metrics_df = self._table(
            f"evaluations/{name}", partial(evaluate, model, eval_df)
        )
        n_eval, _, auc, quality = metrics_df.first()
        n_scored = 0
        if predict:
            build_predictions = partial(model.predict, scoring_df.drop("split"))
            n_scored = self._table(f"predictions/{name}", build_predictions).count()
        return name, model.encoding.n_rows, n_eval, n_scored, auc, quality

    def _table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        table = Table(self.spark, f"{self.folder}/{name}")
        tag = self.study.identity
        if table.latest_tag() == tag:
            return table.read()
        return table.replace(build(), tag, partition_by)

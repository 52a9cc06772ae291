"""Temporary views that expose sessions, feature sets and model outputs to Spark SQL."""

import re
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from comeback.models.evaluation import evaluate
from comeback.operators import features, labels, products
from comeback.operators.features import DEFAULT_PERIODS, Periods
from comeback.plans.modelling.catalog import Experiment
from comeback.session import run_concurrently
from comeback.sources.sessions import read_sessions


def register_views(
    spark: SparkSession, data_dir: str, periods: Periods = DEFAULT_PERIODS
) -> list[str]:
    """Create or replace the views, and return their names."""
    sessions = read_sessions(spark, data_dir)
    views = {
        "web_sessions": sessions,
        "product_lines": products.explode_products(sessions),
        "visitor_labels": labels.compute_visitor_labels(sessions),
        "basic_features": features.build_basic_features(sessions, periods),
        "session_features": features.build_session_features(sessions, periods),
    }
    return _register_temp_views(views)


def register_model_views(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    model_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> list[str]:
    """Register `<name>_predictions` and `<name>_evaluations` per saved model; return all view names.

    Dots and hyphens in a name become underscores. `model_predictions` and `model_evaluations` union
    the per-model views, with the name in the `model` column. Views are evaluated lazily.
    """
    experiment = Experiment(spark, data_dir, model_dir, periods)
    loaded_models = run_concurrently(
        spark, [partial(experiment.model, name) for name in names]
    )
    models = dict(zip(names, loaded_models, strict=True))
    views = {}
    builders = {
        "predictions": lambda name: models[name].predict(
            experiment.rows(name, "score").drop("split")
        ),
        "evaluations": lambda name: evaluate(
            models[name], experiment.held_out_rows(name)
        ),
    }
    for kind, build_view in builders.items():
        dfs_by_model = {name: build_view(name) for name in models}
        views |= {
            f"{re.sub('[.-]', '_', name)}_{kind}": df
            for name, df in dfs_by_model.items()
        }
        tagged_dfs = (
            df.select(lit(name).alias("model"), "*")
            for name, df in dfs_by_model.items()
        )
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        views[f"model_{kind}"] = reduce(union_by_name, tagged_dfs)
    return _register_temp_views(views)


def _register_temp_views(views: dict[str, DataFrame]) -> list[str]:
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)

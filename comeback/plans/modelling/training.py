"""Train the named models. Each job overwrites its model in the store at `model_dir`."""

from pyspark.sql import DataFrame, SparkSession

from comeback.functions.visits import LABEL
from comeback.operators.features import DEFAULT_PERIODS, FEATURES, SESSION_ID, Periods
from comeback.plans.modelling.catalog import MODELS, Experiment
from comeback.session import create_local_df
from comeback.sources.workspace import checkpoint

_FOREST_OPTIONS = MODELS["boosted_forest"].recipe.options
_TREES_OPTIONS = MODELS["boosted_trees"].recipe.options


def train_logistic_basic(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Train `logistic_basic` on bounce and time on site, and return its weights and log loss."""
    model = Experiment(spark, data_dir, model_dir, periods).train("logistic_basic")
    counts = model.encoding.n_rows, model.encoding.n_positive
    return create_local_df(
        spark,
        [(*counts, model.intercept, *model.number_weights, model.objective)],
        """n_rows BIGINT, n_positive BIGINT, intercept DOUBLE, weight_bounces DOUBLE,
           weight_time_on_site DOUBLE, log_loss DOUBLE""",
    )


def train_logistic_rich(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Train `logistic_rich` on all nine features, and list the weight of every term."""
    return (
        Experiment(spark, data_dir, model_dir, periods).train("logistic_rich").terms()
    )


def train_boosted_forest(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
    l2_reg: float = _FOREST_OPTIONS.l2_reg,
    num_parallel_tree: int = _FOREST_OPTIONS.num_parallel_tree,
    max_tree_depth: int = _FOREST_OPTIONS.max_tree_depth,
    max_iterations: int = _FOREST_OPTIONS.max_iterations,
    min_rel_progress: float = _FOREST_OPTIONS.min_rel_progress,
    learn_rate: float = _FOREST_OPTIONS.learn_rate,
) -> DataFrame:
    """Train `boosted_forest`, with several trees per boosting round, and return a summary."""
    model = Experiment(spark, data_dir, model_dir, periods).train(
        "boosted_forest",
        l2_reg=l2_reg,
        num_parallel_tree=num_parallel_tree,
        max_tree_depth=max_tree_depth,
        max_iterations=max_iterations,
        min_rel_progress=min_rel_progress,
        learn_rate=learn_rate,
    )
    counts = model.encoding.n_rows, model.encoding.n_positive
    return create_local_df(
        spark,
        [(*counts, len(model.groves), model.n_trees, model.depth, model.log_loss)],
        """n_rows BIGINT, n_positive BIGINT, n_rounds BIGINT, n_trees BIGINT, max_depth BIGINT,
           log_loss DOUBLE""",
    )


def train_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
    max_iterations: int = _TREES_OPTIONS.max_iterations,
    min_rel_progress: float = _TREES_OPTIONS.min_rel_progress,
    learn_rate: float = _TREES_OPTIONS.learn_rate,
) -> DataFrame:
    """Train `boosted_trees`, with one tree per boosting round, and score the evaluation period."""
    return _train_and_score(
        Experiment(spark, data_dir, model_dir, periods),
        "boosted_trees",
        max_iterations=max_iterations,
        min_rel_progress=min_rel_progress,
        learn_rate=learn_rate,
    )


def train_neural_net(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Train `neural_net` on all nine features, and score the evaluation period."""
    return _train_and_score(
        Experiment(spark, data_dir, model_dir, periods), "neural_net"
    )


def _train_and_score(experiment: Experiment, name: str, **options: float) -> DataFrame:
    features_df = checkpoint(experiment.rows(name, "train", "eval"))
    scored = experiment.train(name, features_df, **options).score(
        features_df.filter("split = 'eval'")
    )
    return scored.selectExpr(SESSION_ID, LABEL, *FEATURES, "prob")

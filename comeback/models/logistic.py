"""Logistic regression with one weight per numeric feature and per categorical level.

The weights of frequent levels are fitted on the driver, together with the numeric weights. Rare
levels are unbounded in number, so their weights are fitted by the tasks that hold their training
cells and are only ever stored in a DataFrame. If several categorical features have rare levels,
they are fitted by block coordinate descent until none improves the objective.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import cycle, islice
from typing import Any, ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, create_map, explode, expr, lit

from comeback.functions import quote_identifier
from comeback.functions.metrics import double_literal
from comeback.models import newton
from comeback.models.blocks import ArrowBlocks
from comeback.models.classifier import Classifier
from comeback.models.design import DesignBlock, ConvergenceError, RegressionProblem
from comeback.models.encoding import FeatureEncoding, TrainingSet
from comeback.sources.workspace import checkpoint

# A level with only one class has no finite optimum. This penalty on the summed loss gives it one.
_MIN_LEVEL_PENALTY = 1e-7


@dataclass(frozen=True)
class LogisticOptions:
    """Hyperparameters for logistic regression.

    `l2_reg` / 2 times the squared weights is added to the mean log loss. The penalty applies to
    standardized numeric features and one-hot levels, and excludes the intercept.
    `features` restricts the model to a subset of the training set's inputs. A fit that exceeds
    `max_iterations` raises `ConvergenceError`. `shared_levels` is the number of levels per
    categorical feature treated as frequent; it affects how work is distributed, not the optimum.
    """

    l2_reg: float = 0.0
    max_iterations: int = 100
    features: tuple[str, ...] | None = None
    shared_levels: int = 256

    def __post_init__(self):
        if self.l2_reg < 0 or min(self.max_iterations, self.shared_levels) < 1:
            raise ValueError(
                "l2_reg must not be negative, and the other numbers must be positive"
            )


@dataclass(frozen=True)
class LogisticModel(Classifier):
    """A fitted logistic regression.

    Numeric weights are in log-odds per unscaled unit. Level weights are in `encoding.levels`.
    """

    model_type: ClassVar[str] = "logistic_reg"
    encoding: FeatureEncoding
    intercept: float
    number_weights: list[float]
    objective: float

    def log_odds(self, df: DataFrame, output_col: str) -> DataFrame:
        inputs = self.encoding.inputs
        weighted_df = self.encoding.with_level_values(inputs.read(df), "weight")
        log_odds_expr = expr(self.sum_of_terms(inputs.value_columns))
        return inputs.discard(weighted_df.withColumn(output_col, log_odds_expr))

    def sum_of_terms(self, level_weight_exprs: Sequence[str]) -> str:
        """Build the log-odds SQL from one level weight expression per categorical feature."""
        numeric_terms = zip(
            self.number_weights, self.encoding.filled_numbers(), strict=True
        )
        terms = [
            double_literal(self.intercept),
            *(f"{double_literal(weight)} * {value}" for weight, value in numeric_terms),
            *(f"coalesce({weight}, 0)" for weight in level_weight_exprs),
        ]
        return " + ".join(terms)

    def terms(self) -> DataFrame:
        """Return one row per term with its `feature`, `level`, training row count and `weight`."""
        levels_df = self.encoding.levels.selectExpr(
            "feature", "level", "n_rows", "weight"
        )
        names = ["intercept", *self.encoding.inputs.numbers]
        dense_terms = {
            "feature": names,
            "n_rows": [self.encoding.n_rows] * len(names),
            "weight": [self.intercept, *self.number_weights],
        }
        dense_df = levels_df.sparkSession.createDataFrame(pa.table(dense_terms))
        return levels_df.unionByName(dense_df, allowMissingColumns=True)

    def save(self, path: str) -> dict[str, Any]:
        return vars(self) | {"encoding": self.encoding.save(path)}

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: Mapping[str, Any]) -> Self:
        return cls(
            **{
                **metadata,
                "encoding": FeatureEncoding.load(spark, path, metadata["encoding"]),
            }
        )


@dataclass(frozen=True)
class LogisticFamily:
    """Jointly fitted regressions, keyed by name. Each level's `weights` has one entry per model."""

    encoding: FeatureEncoding
    models: dict[str, LogisticModel]

    def log_odds(self, df: DataFrame) -> DataFrame:
        """Return `model`, `log_odds` and `label` for each row and model.

        All models share a single lookup per categorical feature.
        """
        inputs = self.encoding.inputs
        map_entries = []
        for index, (name, model) in enumerate(self.models.items()):
            weight_exprs = [f"{column}[{index}]" for column in inputs.value_columns]
            map_entries += [lit(name), expr(model.sum_of_terms(weight_exprs))]
        return self.encoding.with_level_values(inputs.read(df), "weights").select(
            explode(create_map(map_entries)).alias("model", "log_odds"),
            col(quote_identifier(self.encoding.label)).alias("label"),
        )


def fit_logistic(training: TrainingSet, options: LogisticOptions) -> LogisticModel:
    """Fit a single logistic regression."""
    return fit_logistic_family(training, {"only": options}).models["only"]


def fit_logistic_family(
    training: TrainingSet, variants: Mapping[str, LogisticOptions]
) -> LogisticFamily:
    """Fit several regressions in the same passes over the training cells."""
    training.require_both_classes()
    encoding = training.encoding
    problems = [
        _build_problem(encoding, *item) for item in enumerate(variants.values())
    ]
    n_shared = max(options.shared_levels for options in variants.values())
    frequent_levels = _collect_frequent_levels(encoding, n_shared)
    index_sql = f"array_position(array(-1L{''.join(f', {row.position}' for row in frequent_levels)}), position)"
    levels_df = encoding.levels.selectExpr(
        "*",
        f"coalesce(nullif({index_sql}, 0) + {len(encoding.means) - 1}, 0) AS slot",
        f"array_repeat(0D, {len(problems)}) AS weights",
    )
    fits = [
        newton.FitResult(_initial_weights(encoding, frequent_levels, problem), np.inf)
        for problem in problems
    ]
    high_cardinality = [
        index for index, count in enumerate(encoding.level_counts) if count > n_shared
    ] or [None]
    # Weights change on every iteration, so a broadcast would collect all levels again each time.
    shuffle_features = high_cardinality if len(high_cardinality) > 1 else []
    max_rounds = max(problem.max_steps for problem in problems)
    n_converged = 0
    for feature_index in islice(
        cycle(high_cardinality), max_rounds * len(high_cardinality)
    ):
        previous_objective = sum(fit.objective for fit in fits)
        fits, levels_df = _fit_with_rare_levels(
            feature_index, training, levels_df, problems, fits, shuffle_features
        )
        improvement = previous_objective - sum(fit.objective for fit in fits)
        n_converged = (
            n_converged + 1 if improvement < newton.TOLERANCE * encoding.n_rows else 1
        )
        if n_converged == len(high_cardinality):
            return _family(
                replace(encoding, levels=levels_df),
                frequent_levels,
                variants,
                problems,
                fits,
            )
    raise ConvergenceError(
        f"The rare levels have not settled in {max_rounds} turns each"
    )


def _build_problem(
    encoding: FeatureEncoding, index: int, options: LogisticOptions
) -> RegressionProblem:
    numeric_cols = list(encoding.inputs.numbers)
    categorical_cols = list(encoding.inputs.texts)
    selected = set(options.features or numeric_cols + categorical_cols)
    if unknown := selected.difference(numeric_cols, categorical_cols):
        raise ValueError(f"The training set has no features {sorted(unknown)}")
    return RegressionProblem(
        index,
        dense=[
            0,
            *(
                column
                for column, name in enumerate(numeric_cols, 1)
                if name in selected
            ),
        ],
        texts=[
            column for column, name in enumerate(categorical_cols) if name in selected
        ],
        dense_penalty=options.l2_reg * encoding.n_rows,
        level_penalty=max(float(options.l2_reg * encoding.n_rows), _MIN_LEVEL_PENALTY),
        max_steps=options.max_iterations,
    )


def _collect_frequent_levels(encoding: FeatureEncoding, limit: int) -> list[Row]:
    """Collect the top `limit` levels per feature, ordered by feature and descending frequency."""
    rank_sql = "row_number() OVER (PARTITION BY text ORDER BY n_rows DESC, key) AS rank"
    ranked_df = encoding.levels.selectExpr(
        "text", rank_sql, "position", "n_rows", "n_positive"
    )
    return (
        sorted(ranked_df.filter(f"rank <= {limit}").collect())
        if encoding.n_levels
        else []
    )


def _initial_weights(
    encoding: FeatureEncoding,
    frequent_levels: Sequence[Row],
    problem: RegressionProblem,
) -> np.ndarray:
    """Initialize the intercept to the prior log-odds and single-class levels to extreme weights.

    Newton's method would otherwise need many steps to reach those weights.
    """
    weights = np.zeros(1 + len(encoding.means) + len(frequent_levels))
    weights[0] = encoding.prior_log_odds
    for slot, level in enumerate(frequent_levels, 1 + len(encoding.means)):
        if level.text in problem.texts and level.n_positive in (0, level.n_rows):
            sign = 1 if level.n_positive else -1
            expected_other_class = level.n_rows / (1 + np.exp(sign * weights[0]))
            weights[slot] = sign * np.log1p(
                expected_other_class / (20 * problem.level_penalty)
            )
    return weights


def _fit_with_rare_levels(
    text: int | None,
    training: TrainingSet,
    levels_df: DataFrame,
    problems: Sequence[RegressionProblem],
    previous_fits: Sequence[newton.FitResult],
    shuffle_features: Sequence[int],
) -> tuple[list[newton.FitResult], DataFrame]:
    """Fit the shared weights and the rare levels of the categorical feature at index `text`.

    Returns the fits and the levels DataFrame with updated `weights` for those rare levels.
    """
    encoding = _with_weight_lists(training.encoding, levels_df, len(problems))
    design_df = _build_design_matrix(
        training.cells, encoding, text, len(problems), shuffle_features
    )
    with ArrowBlocks.of(design_df, "group") as blocks:
        initial_weights = [fit.weights for fit in previous_fits]
        fits = newton.minimize(blocks, encoding.n_rows, text, problems, initial_weights)
        if text is None:
            return fits, levels_df
        solved = [
            (problem, fit.weights) for problem, fit in zip(problems, fits, strict=True)
        ]
        schema = "position BIGINT, fitted ARRAY<DOUBLE>"
        fitted_df = blocks.rows(
            partial(_rare_level_weights_batch, solved, text), schema
        )
        joined_df = levels_df.join(fitted_df.hint("merge"), "position", "left")
        updated_df = joined_df.withColumn(
            "weights", coalesce("fitted", "weights")
        ).drop("fitted")
        return fits, checkpoint(updated_df)


def _build_design_matrix(
    cells_df: DataFrame,
    encoding: FeatureEncoding,
    text: int | None,
    n_problems: int,
    shuffle_features: Sequence[int],
) -> DataFrame:
    """Build the `DesignBlock` input, with each rare level of feature `text` in one partition."""
    level_cols = encoding.inputs.value_columns
    other_cols = [column for index, column in enumerate(level_cols) if index != text]
    offset_terms = (
        [f"{column}.weights[{index}]" for column in other_cols]
        for index in range(n_problems)
    )
    offsets = (" + ".join(["0D", *weights]) for weights in offset_terms)
    group_sql = "-1 - monotonically_increasing_id()"
    if text is not None:
        hash_sql = (
            f"-1 - shiftrightunsigned(xxhash64({', '.join(cells_df.columns)}), 1)"
        )
        group_sql = (
            f"IF({level_cols[text]}.slot = 0, {level_cols[text]}.position, {hash_sql})"
        )
    joined_df = encoding.with_level_values(
        cells_df, "struct(slot, position, weights)", shuffle_features
    )
    design_df = joined_df.selectExpr(
        f"array({', '.join(['1D', *encoding.standardized_numbers()])}) AS dense",
        f"CAST(array({', '.join(f'{column}.slot' for column in level_cols)}) AS ARRAY<BIGINT>) AS slots",
        f"array({', '.join(offsets)}) AS offsets",
        f"{group_sql} AS group",
        "n_negative",
        "n_positive",
    )
    return (
        design_df
        if text is None
        else design_df.repartition("group").sortWithinPartitions("group")
    )


def _rare_level_weights_batch(
    solved: Sequence[tuple[RegressionProblem, np.ndarray]], text: int, block: pa.Table
) -> pa.RecordBatch:
    groups = block["group"].to_numpy()
    positions = np.unique(groups[groups >= 0])
    weights = np.zeros((len(positions), len(solved)))
    for problem, shared_weights in solved:
        if text in problem.texts:
            weights[:, problem.number] = DesignBlock(
                block, problem, shared_weights, text
            ).group_weights
    weight_lists = pa.ListArray.from_arrays(
        np.arange(len(positions) + 1) * len(solved), weights.ravel()
    )
    return pa.record_batch({"position": positions, "fitted": weight_lists})


def _with_weight_lists(
    encoding: FeatureEncoding, levels_df: DataFrame, n_models: int
) -> FeatureEncoding:
    size_bytes = encoding.level_bytes + 8 * n_models * encoding.n_levels
    return replace(encoding, levels=levels_df, level_bytes=size_bytes)


def _family(
    encoding: FeatureEncoding,
    frequent_levels: Sequence[Row],
    names: Sequence[str],
    problems: Sequence[RegressionProblem],
    fits: Sequence[newton.FitResult],
) -> LogisticFamily:
    """Build the models: unscale numeric weights and add frequent level weights to the table."""
    stddevs = np.array(encoding.spreads)
    first_level_slot = 1 + len(encoding.means)
    baseline_slots = [
        slot
        for slot, level in enumerate(frequent_levels, first_level_slot)
        if level.rank == 1
    ]
    models = {}
    weight_exprs = []
    passthrough_sql = "* EXCEPT (slot, weights)"
    for name, problem, (weights, objective) in zip(names, problems, fits, strict=True):
        scaled = weights[1:first_level_slot]
        numeric_weights = np.divide(
            scaled, stddevs, out=np.zeros_like(scaled), where=stddevs > 0
        )
        # Without a penalty, a constant can shift between a feature's level weights and the
        # intercept. Use the most frequent level as the baseline, with weight 0 like unseen values.
        shifts = weights[baseline_slots] * (problem.dense_penalty == 0)
        fitted_sql = f"IF(slot = 0, weights[{problem.number}], {_double_array_sql(weights)}[slot])"
        weight_exprs.append(f"{fitted_sql} - {_double_array_sql(shifts)}[text]")
        extra_penalty = (
            (problem.level_penalty - problem.dense_penalty)
            * weights[first_level_slot:] ** 2
            / 2
        )
        levels_df = encoding.levels.selectExpr(
            passthrough_sql, f"{weight_exprs[-1]} AS weight"
        )
        models[name] = LogisticModel(
            replace(encoding, levels=levels_df),
            intercept=float(
                weights[0] - numeric_weights @ encoding.means + shifts.sum()
            ),
            number_weights=numeric_weights.tolist(),
            objective=float(objective - extra_penalty.sum()) / encoding.n_rows,
        )
    levels_df = encoding.levels.selectExpr(
        passthrough_sql, f"array({', '.join(weight_exprs)}) AS weights"
    )
    return LogisticFamily(_with_weight_lists(encoding, levels_df, len(models)), models)


def _double_array_sql(values: np.ndarray) -> str:
    return f"CAST(array({', '.join(map(double_literal, values))}) AS ARRAY<DOUBLE>)"

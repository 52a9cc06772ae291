"""Feature statistics computed before training: numeric means and categorical levels.

The distinct values of categorical features, called levels, are kept in a DataFrame. Cardinality is
unbounded (e.g. referring sites), so it is broadcast only when its measured size is small.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from itertools import accumulate
from math import log, sqrt
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import BooleanType, NumericType, StringType

from comeback.functions import exprs, quote_identifier
from comeback.functions.metrics import double_literal, finite_or_null
from comeback.operators import joins
from comeback.session import run_concurrently
from comeback.sources.files import escape_glob
from comeback.sources.workspace import checkpoint

# Pseudo-count of positives used to smooth a level's purchase rate towards the overall rate.
_PRIOR_POSITIVES = 4
# `monotonically_increasing_id` stores the row number in this many low bits, the partition ID above.
_ROW_BITS = 33
_PARTITION_ID = f"INT(shiftright(serial, {_ROW_BITS}))"


@dataclass(frozen=True)
class ModelInputs:
    """A model's numeric and categorical features, as mappings from name to SQL expression.

    Training and scoring add three kinds of temporary columns: the numeric values, a join key for
    each categorical feature, and the value looked up for each key.
    """

    numbers: Mapping[str, str]
    texts: Mapping[str, str]

    @classmethod
    def from_columns(cls, df: DataFrame, names: Iterable[str]) -> Self:
        """Use the named columns as numeric or categorical features, based on their data types."""
        numeric, categorical = {}, {}
        for name in names:
            data_type = df.schema[name].dataType
            if isinstance(data_type, NumericType):
                numeric[name] = quote_identifier(name)
            elif isinstance(data_type, StringType | BooleanType):
                categorical[name] = quote_identifier(name)
            else:
                raise ValueError(
                    f"{name} is {data_type.simpleString()}, which cannot be a feature"
                )
        if not numeric and not categorical:
            raise ValueError("A model needs at least one feature")
        return cls(numeric, categorical)

    @property
    def size(self) -> int:
        return len(self.numbers) + len(self.texts)

    @property
    def number_columns(self) -> list[str]:
        return [f"_number_{index}" for index in range(len(self.numbers))]

    @property
    def key_columns(self) -> list[str]:
        return [f"_key_{index}" for index in range(len(self.texts))]

    @property
    def value_columns(self) -> list[str]:
        return [f"_value_{index}" for index in range(len(self.texts))]

    def read(self, df: DataFrame) -> DataFrame:
        """Add the numeric and join key columns. A key is `<index>=<value>`, or `<index>` if null."""
        numeric_exprs = (
            finite_or_null(f"CAST({sql} AS DOUBLE)") for sql in self.numbers.values()
        )
        key_exprs = (
            f"concat_ws('=', '{index}', CAST({sql} AS STRING))"
            for index, sql in enumerate(self.texts.values())
        )
        named_exprs = zip(
            [*numeric_exprs, *key_exprs],
            self.number_columns + self.key_columns,
            strict=True,
        )
        return df.selectExpr("*", *(f"{sql} AS {name}" for sql, name in named_exprs))

    def discard(self, df: DataFrame) -> DataFrame:
        """Drop the temporary columns."""
        return df.drop(*self.number_columns, *self.key_columns, *self.value_columns)


@dataclass(frozen=True)
class FeatureEncoding:
    """Feature statistics fitted on the training data and applied unchanged to new data.

    `levels` has one row per categorical value, with its join `key`, feature index (`text`), feature
    name (`feature`), `level`, `n_rows`, `n_positive` and a zero-based `position`.
    """

    model_type: ClassVar[str] = "encoding"
    label: str
    inputs: ModelInputs
    n_rows: int
    n_positive: int
    means: list[float]
    spreads: list[float]
    levels: DataFrame
    level_counts: list[int]
    level_bytes: int

    @property
    def n_levels(self) -> int:
        return sum(self.level_counts)

    @property
    def prior_log_odds(self) -> float:
        return log(self.n_positive / (self.n_rows - self.n_positive))

    def filled_numbers(self) -> list[str]:
        """Return SQL expressions that impute null numeric features with the training mean."""
        columns = zip(self.inputs.number_columns, self.means, strict=True)
        return [
            f"coalesce({column}, {double_literal(mean)})" for column, mean in columns
        ]

    def standardized_numbers(self) -> list[str]:
        """Return SQL expressions for the z-scores of the imputed features; 0 for constant ones."""
        return [
            (
                f"(({imputed} - {double_literal(mean)}) / {double_literal(stddev)})"
                if stddev
                else "0D"
            )
            for imputed, mean, stddev in zip(
                self.filled_numbers(), self.means, self.spreads, strict=True
            )
        ]

    def level_evidence(self) -> str:
        """Return a SQL expression over `levels` for each level's smoothed weight of evidence."""
        prior_negatives = (
            _PRIOR_POSITIVES * (self.n_rows - self.n_positive) / self.n_positive
        )
        odds = f"(n_positive + {_PRIOR_POSITIVES}) / (n_rows - n_positive + {double_literal(prior_negatives)})"
        return f"(ln({odds}) - {double_literal(self.prior_log_odds)})"

    def with_level_values(
        self, df: DataFrame, value_expr: str, merge_join_indexes: Collection[int] = ()
    ) -> DataFrame:
        """Add the value columns: `value_expr` evaluated on each key's level, or null if unseen.

        Features in `merge_join_indexes` use a sort-merge join, so their levels are never broadcast.
        """
        broadcast_candidates_df = self.levels.filter(
            ~col("text").isin(list(merge_join_indexes))
        )
        can_broadcast = self.level_bytes <= joins.MAX_BROADCAST_BYTES
        columns = zip(self.inputs.key_columns, self.inputs.value_columns, strict=True)
        for index, (key, column) in enumerate(columns):
            levels_df = (
                self.levels.filter(f"text = {index}")
                if index in merge_join_indexes
                else broadcast_candidates_df
            )
            lookup_df = levels_df.selectExpr(
                f"key AS {key}", f"{value_expr} AS {column}"
            )
            if index in merge_join_indexes:
                df = joins.lookup_join(df, lookup_df.hint("merge"), [key])
            elif can_broadcast:
                df = df.join(broadcast(lookup_df), key, "left")
            else:
                df = joins.lookup_join(df, lookup_df, [key])
        return df

    def save(self, path: str) -> dict[str, Any]:
        """Write the levels as Parquet under `path` and return the rest as serializable metadata."""
        self.levels.write.parquet(f"{path}/levels")
        metadata = {field.name: getattr(self, field.name) for field in fields(self)}
        return metadata | {
            "inputs": asdict(self.inputs),
            "levels": self.levels.schema.toDDL(),
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: Mapping[str, Any]) -> Self:
        """Load an encoding from the files and metadata produced by `save`."""
        levels_df = spark.read.schema(metadata["levels"]).parquet(
            f"{escape_glob(path)}/levels"
        )
        return cls(
            **{
                **metadata,
                "inputs": ModelInputs(**metadata["inputs"]),
                "levels": levels_df,
            }
        )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows, their encoding, and `cells`: class counts per distinct feature combination.

    Most first visits share feature values, so weighted estimators train on the far smaller `cells`.
    """

    rows: DataFrame
    cells: DataFrame
    encoding: FeatureEncoding

    @classmethod
    def learn(cls, df: DataFrame, label: str, inputs: ModelInputs) -> Self:
        """Aggregate `df` by feature combination in a single scan, then fit the encoding."""
        cells_df = checkpoint(
            inputs.read(df)
            .groupBy(*inputs.number_columns, *inputs.key_columns)
            .agg(
                *exprs(
                    "count(*) AS n_rows",
                    f"count_if({quote_identifier(label)} = 1) AS n_positive",
                    f"count_if({quote_identifier(label)} = 0) AS n_negative",
                )
            )
        )
        numeric_stats, level_stats = run_concurrently(
            df.sparkSession,
            [
                lambda: _compute_numeric_stats(cells_df, inputs, label),
                lambda: _compute_level_stats(cells_df, inputs),
            ],
        )
        return cls(
            df, cells_df, FeatureEncoding(label, inputs, **numeric_stats, **level_stats)
        )

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.encoding.n_positive < self.encoding.n_rows

    def require_both_classes(self) -> None:
        """Raise `ValueError` unless the training data contains both classes."""
        if not self.has_both_classes:
            raise ValueError(
                f"Training needs both classes of {self.encoding.label}, but"
                f" {self.encoding.n_positive} of {self.encoding.n_rows} rows are positive"
            )


def _compute_numeric_stats(
    cells_df: DataFrame, inputs: ModelInputs, label: str
) -> dict[str, Any]:
    stat_exprs = (
        f"struct(sum(IF({x} IS NULL, 0, n_rows)), sum(n_rows * {x}), sum(n_rows * {x} * {x}),"
        f" min({x}) < max({x}))"
        for x in inputs.number_columns
    )
    count_exprs = (
        f"coalesce(sum({column}), 0)"
        for column in ("n_rows", "n_positive", "n_negative")
    )
    n_rows, n_positive, n_negative, *feature_stats = cells_df.selectExpr(
        *count_exprs, *stat_exprs
    ).first()
    if n_positive + n_negative < n_rows:
        raise ValueError(
            f"{label} is neither 0 nor 1 in {n_rows - n_positive - n_negative} rows"
        )
    means, stddevs = [], []
    for n_values, total, sum_squares, has_variance in feature_stats:
        means.append(total / n_values if n_values else 0.0)
        stddevs.append(
            sqrt(max(sum_squares - total * means[-1], 0) / n_rows)
            if has_variance
            else 0.0
        )
    return {
        "n_rows": n_rows,
        "n_positive": n_positive,
        "means": means,
        "spreads": stddevs,
    }


def _compute_level_stats(cells_df: DataFrame, inputs: ModelInputs) -> dict[str, Any]:
    """Count the levels, collecting only a summary per feature and partition to the driver."""
    keys_expr = f"CAST(array({', '.join(inputs.key_columns)}) AS ARRAY<STRING>)"
    counts_df = checkpoint(
        cells_df.selectExpr(
            f"posexplode({keys_expr}) AS (text, key)", "n_rows", "n_positive"
        )
        .groupBy("key", "text")
        .agg(*exprs("sum(n_rows) AS n_rows", "sum(n_positive) AS n_positive"))
        .withColumn("serial", monotonically_increasing_id())
    )
    partition_stats = (
        counts_df.groupBy("text", expr(f"{_PARTITION_ID} AS partition"))
        .agg(*exprs("count(*) AS size", "sum(octet_length(key) + 32) AS bytes"))
        .collect()
    )
    offsets = _partition_offsets(partition_stats)
    feature_names = lit(list(inputs.texts)).cast("array<string>")
    levels_df = counts_df.withColumn("feature", get(feature_names, "text")).selectExpr(
        "* EXCEPT (serial)",
        "get(split(key, '=', 2), 1) AS level",
        f"serial - array({', '.join(f'{offset}L' for offset in offsets)})[{_PARTITION_ID}] AS position",
    )
    stats_by_feature = [
        [row for row in partition_stats if row.text == index]
        for index in range(len(inputs.texts))
    ]
    return {
        "levels": levels_df,
        "level_counts": [sum(row.size for row in stats) for stats in stats_by_feature],
        "level_bytes": sum(row.bytes for row in partition_stats),
    }


def _partition_offsets(partition_stats: Sequence[Row]) -> list[int]:
    """Return the offset to subtract from each partition's IDs to make them consecutive from 0."""
    sizes = [0] * (1 + max((row.partition for row in partition_stats), default=0))
    for row in partition_stats:
        sizes[row.partition] += row.size
    starts = accumulate(sizes, initial=0)
    return [(partition << _ROW_BITS) - start for partition, start in enumerate(starts)]

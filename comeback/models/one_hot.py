"""One-hot encoding of features as indexed inputs, for training outside this library.

Numeric features come first, then one 0/1 input per level, then one per categorical feature for
unseen values. An encoded row is sparse: the `indices` of its active inputs and their `values`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from comeback.models.encoding import FeatureEncoding
from comeback.session import create_local_df


def build_input_dictionary(encoding: FeatureEncoding) -> DataFrame:
    """Return one row per input: its `index`, `feature`, `kind`, `level` and `fill` for nulls."""
    numeric_cols = encoding.inputs.numbers
    categorical_cols = encoding.inputs.texts
    fill_values = enumerate(zip(numeric_cols, encoding.means, strict=True))
    numeric_rows = [
        (index, name, "numeric", None, mean) for index, (name, mean) in fill_values
    ]
    unseen_rows = [
        (index, name, "unseen", None, None)
        for index, name in enumerate(
            categorical_cols, len(numeric_cols) + encoding.n_levels
        )
    ]
    levels_df = encoding.levels.selectExpr(
        f"position + {len(numeric_cols)} AS index",
        "feature",
        "'level' AS kind",
        "level",
        "CAST(NULL AS DOUBLE) AS fill",
    )
    return levels_df.union(
        create_local_df(
            levels_df.sparkSession, numeric_rows + unseen_rows, levels_df.schema.toDDL()
        )
    )


def encode(encoding: FeatureEncoding, df: DataFrame) -> DataFrame:
    """Add the sparse `indices` and `values` columns."""
    inputs = encoding.inputs
    n_numeric = len(inputs.numbers)
    level_indices = (
        f"{n_numeric} + coalesce({position}, {encoding.n_levels + feature_index})"
        for feature_index, position in enumerate(inputs.value_columns)
    )
    indices = [*(f"{index}L" for index in range(n_numeric)), *level_indices]
    values = encoding.filled_numbers() + ["1D"] * len(inputs.texts)
    sparse_cols = {
        "indices": expr(f"array({', '.join(indices)})"),
        "values": expr(f"array({', '.join(values)})"),
    }
    indexed_df = encoding.with_level_values(inputs.read(df), "position")
    return inputs.discard(indexed_df.withColumns(sparse_cols))

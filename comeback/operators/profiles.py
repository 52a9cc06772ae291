"""Distribution profiles of the nine features, computed before model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from comeback.functions import exprs
from comeback.functions.dates import floor_div
from comeback.functions.visits import LABEL
from comeback.operators.features import FEATURES, SPLITS


def return_rate_by_bucket(df: DataFrame) -> DataFrame:
    """Compute the return-buyer rate per feature bucket and its lift over the overall rate."""
    counts = _count_by_bucket(df, n_rows="true", n_positive=f"{LABEL} = 1")
    return counts.selectExpr(
        "feature",
        "bucket",
        "n_rows",
        "n_positive",
        "n_positive / n_rows AS rate",
        "try_divide(n_positive / n_rows, all_n_positive / all_n_rows) AS lift",
    )


def compute_feature_drift(df: DataFrame) -> DataFrame:
    """Compute each feature's total variation distance between training and each later split."""
    counts = _count_by_bucket(df, **{split: f"split = '{split}'" for split in SPLITS})
    unpivot_expr = "stack(2, 'eval', eval, all_eval, 'score', score, all_score)"
    return (
        counts.selectExpr(
            "feature",
            "train",
            "all_train",
            f"{unpivot_expr} AS (split, later, all_later)",
        )
        .filter("train + later > 0")
        .groupBy("feature", "split")
        .agg(
            *exprs(
                "count(*) AS n_buckets",
                "sum(IF(train = 0, later, 0)) AS n_unseen",
                "sum(abs(try_divide(later, all_later) - try_divide(train, all_train))) AS gaps",
            )
        )
        .filter("gaps IS NOT NULL")
        .selectExpr("* EXCEPT (gaps)", "least(gaps / 2, 1) AS distance")
    )


def _count_by_bucket(df: DataFrame, **conditions: str) -> DataFrame:
    """Count rows matching each named condition per feature bucket, and per feature as `all_<name>`.

    A bucket is the feature value cast to a string, with time on site floored to whole minutes.
    """
    bucket_exprs = {name: name for name in FEATURES} | {
        "time_on_site": floor_div("time_on_site", 60)
    }
    stack_args = ", ".join(
        f"'{name}', CAST({expr} AS STRING)" for name, expr in bucket_exprs.items()
    )
    counts = (
        df.selectExpr(
            "*", f"stack({len(bucket_exprs)}, {stack_args}) AS (feature, bucket)"
        )
        .groupBy("feature", "bucket")
        .agg(
            *exprs(
                *(
                    f"count_if({condition}) AS {name}"
                    for name, condition in conditions.items()
                )
            )
        )
    )
    feature_totals = counts.groupBy("feature").agg(
        *exprs(*(f"sum({name}) AS all_{name}" for name in conditions))
    )
    return counts.join(broadcast(feature_totals), "feature")

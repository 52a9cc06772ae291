"""Anti-join and deduplication helpers that avoid shuffling a large table when few rows are removed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from comeback.operators.joins import broadcast_if_small, lookup_join
from comeback.sources.workspace import checkpoint


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left anti join `df` with `keys_df` on all columns of `keys_df`. Null keys never match."""
    return lookup_join(df, broadcast_if_small(keys_df), keys_df.columns, "anti").select(
        df.columns
    )


def find_duplicate_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Return the ids that occur in more than one row."""
    return df.groupBy(id_column).count().filter("count > 1").select(id_column)


def deduplicate_rows(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Drop rows with a null id, and deduplicate the rest on `id_column` and `content_column`."""
    df = df.filter(col(id_column).isNotNull())
    duplicate_ids_df = find_duplicate_ids(df, id_column)
    if not duplicate_ids_df.count():
        return df
    duplicate_ids_df = checkpoint(duplicate_ids_df)
    deduplicated_df = df.join(duplicate_ids_df, id_column, "semi").dropDuplicates(
        [id_column, content_column]
    )
    return df.join(duplicate_ids_df, id_column, "anti").unionByName(deduplicated_df)

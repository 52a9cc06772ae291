"""Fold assignment and bounded training samples for labelled documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from comeback.llm.inputs import select_id_and_text, repartition_if_small

MAX_TRAINING_ROWS = 20_000


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of `doc_id` as a string, mod `n_folds`, is `fold`. False if null."""
    return expr(f"crc32(CAST(doc_id AS STRING)) % {n_folds} <=> {fold}")


def sample_training_data(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for at most `max_rows` labelled IDs, sampled by ID hash.

    Labels other than 0 and 1 are ignored. An ID with both labels resolves to 1.
    """
    sampled_labels = (
        labels.filter(col(label_column).isin(0, 1) & col("doc_id").isNotNull())
        .groupBy(col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.max(label_column).cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return repartition_if_small(select_id_and_text(docs)).join(
        broadcast(sampled_labels), "doc_id"
    )

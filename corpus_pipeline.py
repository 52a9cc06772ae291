"""Build training sequences from raw documents: two quality filters, deduplication and packing.

Each stage takes a Spark session, the previous stage's output and the data directory. The first
stage drops null and empty texts, and the third drops duplicate rows. Long texts are not truncated,
rows with a null ID are never treated as duplicates, extra columns pass through to the last stage,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from comeback.llm.duplicates.jaccard import drop_near_duplicates
from comeback.llm.inputs import read_table, resolve_tokenizer_path
from comeback.llm.jobs import DECISION_THRESHOLD, quality_model
from comeback.llm.quality.classifier import drop_low_quality
from comeback.llm.quality.outliers import drop_outliers
from comeback.llm.tokens.packing import split_into_pieces
from comeback.sources.workspace import stage_as_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers within their source."""
    return drop_outliers(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop low-scoring documents. The model trains on the raw table, which still has negatives."""
    return drop_low_quality(docs, quality_model(spark, sf_dir), DECISION_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments of 2,048-token sequences, with a checksum per segment."""
    return split_into_pieces(docs, resolve_tokenizer_path()).selectExpr(
        "*", "crc32(ids) AS ids_crc32"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, staging intermediate results as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, run_stage in STAGES[:-1]:
        docs = stage_as_parquet(run_stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)

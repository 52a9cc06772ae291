"""Jobs that run each corpus operator on a data directory and return auditable row-level results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from comeback.llm.duplicates.jaccard import cluster_texts
from comeback.llm.duplicates.vectors import mark_duplicate_vectors
from comeback.llm.inputs import read_table, resolve_tokenizer_path
from comeback.llm.labels import in_fold
from comeback.llm.quality.classifier import score_quality, train_quality_model
from comeback.llm.quality.outliers import flag_outliers
from comeback.llm.quality.rules import RuleEnsemble
from comeback.llm.tokens.bpe import BytePairCodec
from comeback.llm.tokens.id_files import read_id_files, write_id_files
from comeback.llm.tokens.packing import split_into_pieces
from comeback.llm.toxicity.passages import scan_for_toxicity, train_toxicity_model
from comeback.llm.warc.reading import index_pages, read_records
from comeback.llm.warc.writing import write_archives
from comeback.sources.workspace import resolve_output_dir

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.3

# (number of folds, index of the held-out fold)
_QUALITY_FOLD, _TOXICITY_FOLD = (5, 0), (4, 2)
_N_TOKENS = "octet_length(ids) DIV 4 AS n_tokens"


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip `pages` through WARC files and return each page's payload size and digest."""
    output_path = resolve_output_dir(spark, "archive_pages", output_dir)
    archives = write_archives(read_table(spark, data_dir, "pages"), output_path)
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return index_pages(read_records(archives)).select(*columns)


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write `documents` as compressed token ID files, read them back, and return checksums."""
    output_path = resolve_output_dir(spark, "store_token_ids", output_dir)
    write_id_files(
        read_table(spark, data_dir, "documents"),
        output_path,
        resolve_tokenizer_path(tokenizer_dir),
    )
    stored = read_id_files(spark, output_path)
    return stored.selectExpr("doc_id", "start", _N_TOKENS, "crc32(ids) AS ids_crc32")


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip `documents` through BPE and return digests of the token IDs and decoded text."""
    codec = BytePairCodec(resolve_tokenizer_path(tokenizer_dir))
    return codec.decode(
        codec.encode(read_table(spark, data_dir, "documents"))
    ).selectExpr(
        "doc_id",
        _N_TOKENS,
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality classifier for a data directory, excluding the held-out fold's labels."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*_QUALITY_FOLD))
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train quality rules on 80% of `labels` and score all `documents`."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return _select_predictions(scored, in_fold(*_QUALITY_FOLD))


def find_quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in `documents` by the base rules and distance from their source's baseline."""
    return flag_outliers(read_table(spark, data_dir, "documents")).drop("row_key")


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster `embeddings` with cosine similarity >= 0.95 and mark one per cluster to keep."""
    return mark_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack `documents` into 2,048-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    checksum = "crc32(ids) AS ids_crc32"
    pieces = split_into_pieces(docs, resolve_tokenizer_path(tokenizer_dir))
    return pieces.selectExpr(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a word-level toxicity model on 75% of `labels` and find toxic `documents` passages."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*_TOXICITY_FOLD)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(scan_for_toxicity(docs, model), held_out, "passages")


def group_similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster `documents` whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return cluster_texts(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, *extra_columns: str
) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_columns
    )

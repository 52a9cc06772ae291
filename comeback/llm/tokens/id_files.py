"""Write and read a tokenized corpus as a folder of compressed token id files, sorted by `doc_id`."""

from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from comeback.llm import shards
from comeback.llm.arrays import Batches, slice_batches
from comeback.llm.inputs import select_id_and_text
from comeback.llm.tokens import blocks
from comeback.llm.tokens.encoding import Encoder, broadcast_encoder, append_end_id
from comeback.llm.tokens.memo import TOKEN_ID_DTYPE
from comeback.llm.tokens.offsets import with_global_start
from comeback.sources.files import qualify_path

_MANIFEST_SCHEMA = "part INT, local_start BIGINT, n_ids BIGINT, file STRING, offset BIGINT, size BIGINT"


def write_id_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    block_ids: int = 1_500_000,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and write the token ids in ascending `doc_id` order.

    Each task writes one file of blocks. A block holds whole documents and about `block_ids` tokens.
    Returns the manifest, with one row per block. The folder must not already contain a manifest.

    A null or empty text is stored as just `end_id`, and a very long text produces a larger block.
    Every row is written: null ids sort first, and duplicate ids are ordered by a hash of the text.
    Empty input gives an empty manifest. Columns other than `doc_id` and `text` are ignored.
    """
    spark = docs_df.sparkSession
    get_encoder, folder = broadcast_encoder(spark, tokenizer_path), qualify_path(
        spark, folder
    )

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        block_batches = _encode_into_blocks(
            slice_batches(batches, "text"), get_encoder(), block_ids
        )
        if (first_batch := next(block_batches, None)) is None:
            return
        entries = []
        file_name = shards.new_shard_name(".ids")
        token_offset = 0
        with shards.create(f"{folder}/{file_name}") as file:
            for batch in chain([first_batch], block_batches):
                token_ids = append_end_id(batch["ids"], end_id)
                entry = {
                    "part": pa.scalar(TaskContext.get().partitionId(), pa.int32()),
                    "local_start": token_offset,
                    "n_ids": len(token_ids.values),
                    "file": file_name,
                    "offset": file.tell(),
                    "size": file.write(blocks.pack_block(batch["doc_id"], token_ids)),
                }
                entries.append(entry)
                token_offset += len(token_ids.values)
        yield pa.RecordBatch.from_pylist(entries)

    sort_keys = ("doc_id", "tie_break")
    texts_df = select_id_and_text(docs_df).withColumn("tie_break", xxhash64("text"))
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return shards.write_manifest(
        sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA), folder
    )


def read_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: `doc_id`, `start` (its global token offset) and `ids`.

    Blocks are decoded in parallel. A corrupt block fails the job, reporting its file and offset.
    """
    folder = qualify_path(spark, folder)

    def read_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with shards.open_for_reading(f"{folder}/{entry['file']}") as file:
                block = file.read_at(entry["size"], entry["offset"])
            try:
                doc_ids, token_ids = blocks.unpack_block(block)
            except blocks.CorruptBlockError as error:
                error.add_note(
                    f"It begins at byte {entry['offset']} of {entry['file']}"
                )
                raise
            starts = entry["global_start"] + token_ids.offsets[:-1]
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": starts, "ids": token_ids.to_binary()}
            )

    manifest_df = with_global_start(shards.read_manifest(spark, folder))
    return shards.distribute_splits(manifest_df).mapInArrow(
        read_blocks, "doc_id BIGINT, start BIGINT, ids BINARY"
    )


def _encode_into_blocks(
    batches: Iterable[pa.RecordBatch], encode: Encoder, block_ids: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize the batches and regroup them into block-sized batches of `doc_id` and `ids`."""
    buffer, block_bytes = [], block_ids * TOKEN_ID_DTYPE.itemsize
    encoded_batches = (
        pa.record_batch({"doc_id": b["doc_id"], "ids": encode(b["text"])})
        for b in batches
    )
    for batch in slice_batches(encoded_batches, "ids", block_bytes):
        buffer.append(batch)
        if sum(b.nbytes for b in buffer) >= block_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)

"""The compressed block format. A token id file is a plain concatenation of blocks.

    header    magic; counts of documents, tokens and distinct token ids; sizes of the next two
              sections; CRC-32 of the token ids
    index     zlib-compressed: document ids, their null mask, document lengths, distinct token ids
    payload   the token ids as indices into the distinct ids, encoded by `range_coder`
    checksum  CRC-32 of all of the above

All numbers are little-endian. The coder's model is reset for each block, so blocks can be decoded
independently and corruption is confined to a single block.
"""

import struct
import zlib

import numpy as np
import pyarrow as pa

from comeback.llm.arrays import RaggedArray
from comeback.llm.tokens import range_coder
from comeback.llm.tokens.memo import TOKEN_ID_DTYPE

_MAGIC = b"IDS2"
# Legacy IDS1 blocks, whose model was updated from every sixth step, remain readable.
_UPDATE_INTERVAL_BY_MAGIC = {b"IDS1": 6, _MAGIC: 1}
_HEADER, _CHECKSUM = "<4s6I", "<I"
_HEADER_SIZE = struct.calcsize(_HEADER)
_CHECKSUM_SIZE = struct.calcsize(_CHECKSUM)


class CorruptBlockError(ValueError):
    """Raised when a block fails its magic number or checksum validation."""


def pack_block(doc_ids: pa.Array, token_ids: RaggedArray) -> bytes:
    """Serialize whole documents into a block. Together they must contain at least one token."""
    is_used = np.zeros(token_ids.values.max() + 1, bool)
    is_used[token_ids.values] = True
    distinct_ids = np.flatnonzero(is_used)
    id_to_index = np.cumsum(is_used, dtype=np.int32) - 1
    payload = range_coder.encode(id_to_index.take(token_ids.values), len(distinct_ids))
    columns = (
        np.diff(doc_ids.fill_null(0).to_numpy(), prepend=0).astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        token_ids.lengths.astype(TOKEN_ID_DTYPE),
        np.diff(distinct_ids, prepend=0).astype(TOKEN_ID_DTYPE),
    )
    index = zlib.compress(b"".join(column.tobytes() for column in columns))
    counts = (
        len(doc_ids),
        len(token_ids.values),
        len(distinct_ids),
        len(index),
        len(payload),
    )
    body = (
        struct.pack(_HEADER, _MAGIC, *counts, zlib.crc32(token_ids.values))
        + index
        + payload
    )
    return body + struct.pack(_CHECKSUM, zlib.crc32(body))


def unpack_block(block: bytes) -> tuple[pa.Array, RaggedArray]:
    """Deserialize a `pack_block` block. Raises `CorruptBlockError` if either checksum fails."""
    body = block[:-_CHECKSUM_SIZE]
    checksum = block[-_CHECKSUM_SIZE:]
    update_interval = _UPDATE_INTERVAL_BY_MAGIC.get(bytes(body[: len(_MAGIC)]))
    if not update_interval or struct.pack(_CHECKSUM, zlib.crc32(body)) != checksum:
        raise CorruptBlockError("The block's bytes do not match their checksum")
    _, n_docs, n_ids, n_distinct, index_size, _, ids_checksum = struct.unpack_from(
        _HEADER, body
    )
    index = zlib.decompress(body[_HEADER_SIZE : _HEADER_SIZE + index_size])
    doc_id_deltas, is_null, lengths, distinct_id_deltas = np.split(
        np.frombuffer(index, np.uint8),
        n_docs * np.cumsum([8, 1, TOKEN_ID_DTYPE.itemsize]),
    )
    indices = range_coder.decode(
        body[_HEADER_SIZE + index_size :], n_ids, n_distinct, update_interval
    )
    token_ids = np.cumsum(
        distinct_id_deltas.view(TOKEN_ID_DTYPE), dtype=TOKEN_ID_DTYPE
    ).take(indices)
    if zlib.crc32(token_ids) != ids_checksum:
        raise CorruptBlockError("The decoded ids do not match their checksum")
    doc_ids = pa.array(np.cumsum(doc_id_deltas.view("<i8")), mask=is_null.view(bool))
    return doc_ids, RaggedArray.of_lengths(token_ids, lengths.view(TOKEN_ID_DTYPE))

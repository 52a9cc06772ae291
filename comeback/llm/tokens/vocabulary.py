"""Load the tokens and merges of a byte-level BPE tokenizer file."""

from dataclasses import dataclass
from typing import Self

from comeback.llm.tokens.words import BYTE_TO_UNICODE, added_tokens, is_plain_bpe


@dataclass(frozen=True)
class Vocabulary:
    """Id-to-bytes and byte-to-id lookup tables, (left, right, merged) merges and added tokens."""

    token_bytes: list[bytes]
    byte_tokens: list[int]
    merges: list[tuple[int, int, int]]
    added: dict[bytes, int]

    @classmethod
    def of(cls, tokenizer_config: dict) -> Self:
        """Build from a parsed tokenizer file. Raises ValueError unless it is plain byte-level BPE."""
        model = tokenizer_config["model"]
        if not is_plain_bpe(tokenizer_config):
            raise ValueError(
                "Only byte-level BPE tokenizers without a normalizer are supported"
            )
        token_to_id = model["vocab"]
        byte_tokens = [token_to_id[chr(code_point)] for code_point in BYTE_TO_UNICODE]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        _validate_merge_order(byte_tokens, merges)

        added = {
            content.encode(): token_id
            for content, token_id in added_tokens(tokenizer_config).items()
        }
        unicode_to_byte = {
            int(code_point): byte for byte, code_point in enumerate(BYTE_TO_UNICODE)
        }
        token_bytes = [b""] * (max(*token_to_id.values(), *added.values()) + 1)
        for token, token_id in token_to_id.items():
            token_bytes[token_id] = token.translate(unicode_to_byte).encode(
                "latin-1", "replace"
            )
        for content, token_id in added.items():
            token_bytes[token_id] = content
        return cls(token_bytes, byte_tokens, merges, added)


def _validate_merge_order(
    byte_tokens: list[int], merges: list[tuple[int, int, int]]
) -> None:
    known_ids = set(byte_tokens)
    for left, right, merged in merges:
        if left not in known_ids or right not in known_ids or merged in known_ids:
            raise ValueError(
                "Each merge must make a new token from two that exist before it"
            )
        known_ids.add(merged)

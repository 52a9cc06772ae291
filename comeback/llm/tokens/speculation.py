"""Speculative byte-pair encoding: propose a tokenization, then verify it.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes. A cheap greedy longest-match tokenization can therefore be verified pairwise, for
all words in a batch at once. Only words with an invalid pair fall back to the slower exact BPE.
"""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from comeback.llm.arrays import RaggedArray
from comeback.llm.tokens.memo import TOKEN_ID_DTYPE
from comeback.llm.tokens.vocabulary import Vocabulary


class SpeculativeEncoder:
    """A word encoder whose output is identical to standard rank-ordered BPE."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._lefts, self._rights, merged = (
            np.array(vocabulary.merges, np.int64).reshape(-1, 3).T
        )
        self._merge_ranks = pd.Index(self._lefts << 32 | self._rights)
        self._rank_of_pair = {
            merge[:2]: rank for rank, merge in enumerate(vocabulary.merges)
        }
        self._rank_of_token = np.full(len(vocabulary.token_bytes), -1)
        self._rank_of_token[merged] = np.arange(len(merged))
        self._trie_edges, self._token_at_node = self._build_trie()
        self._token_lengths = np.array([len(token) for token in vocabulary.token_bytes])

    def __call__(self, words: pa.Array) -> RaggedArray:
        draft = self.propose(words)
        word_indices = np.repeat(np.arange(len(words)), draft.lengths)
        pair_starts = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        is_compatible = self.compatible(
            draft.values[pair_starts], draft.values[pair_starts + 1]
        )
        added_tokens = pa.array(list(self._vocabulary.added), pa.binary())
        needs_fallback = pc.is_in(words, added_tokens).to_numpy(zero_copy_only=False)
        needs_fallback[word_indices[pair_starts[~is_compatible]]] = True
        exact = [
            np.array(self.merge(w), TOKEN_ID_DTYPE).tobytes()
            for w in words.filter(needs_fallback).to_pylist()
        ]
        corrected = pc.replace_with_mask(
            draft.to_binary(), needs_fallback, pa.array(exact, pa.binary())
        )
        return RaggedArray.of_binary(corrected, TOKEN_ID_DTYPE)

    def propose(self, words: pa.Array) -> RaggedArray:
        """Tokenize each word by greedy longest match, from left to right."""
        data, offsets = RaggedArray.of_binary(words)
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        longest = self._longest_tokens(data, word_ends)
        is_token_start = np.zeros(len(data), bool)
        positions = offsets[:-1][np.diff(offsets) > 0]
        while len(positions):
            is_token_start[positions] = True
            next_positions = positions + self._token_lengths[longest[positions]]
            positions = next_positions[next_positions < word_ends[positions]]
        token_starts = np.flatnonzero(is_token_start)
        return RaggedArray(
            longest[token_starts], np.searchsorted(token_starts, offsets)
        )

    def compatible(
        self,
        lefts: np.ndarray,
        rights: np.ndarray,
        rank_limits: np.ndarray | None = None,
    ) -> np.ndarray:
        """Check that no merge ranked below `rank_limits` crosses each pair's token boundary.

        Merges along the boundary are undone in reverse rank order. A pair is incompatible if the
        two tokens at the boundary could ever have been merged before the merge just undone.
        """
        is_compatible, pending = np.ones(len(lefts), bool), np.arange(len(lefts))
        lefts, rights = lefts.astype(np.int64), rights.astype(np.int64)
        rank_limits = (
            np.full(len(lefts), len(self._lefts))
            if rank_limits is None
            else rank_limits
        )
        while len(pending):
            boundary_rank = self._merge_ranks.get_indexer(lefts << 32 | rights)
            has_conflict = (boundary_rank >= 0) & (boundary_rank < rank_limits)
            is_compatible[pending[has_conflict]] = False
            left_rank = self._rank_of_token[lefts]
            right_rank = self._rank_of_token[rights]
            undo_left = left_rank > right_rank
            lefts = np.where(undo_left, self._rights[left_rank], lefts)
            rights = np.where(undo_left, rights, self._lefts[right_rank])
            # Equal-rank merges apply left to right, so a boundary merge takes priority in a tie
            # only over the right token's merge.
            rank_limits = np.where(undo_left, left_rank, right_rank + 1)
            is_pending = ~has_conflict & (np.maximum(left_rank, right_rank) >= 0)
            pending, lefts, rights, rank_limits = (
                a[is_pending] for a in (pending, lefts, rights, rank_limits)
            )
        return is_compatible

    def merge(self, word: bytes) -> list[int]:
        """Run exact BPE in O(n log n), merging the lowest-ranked pair until none remains."""
        if word in self._vocabulary.added:
            return [self._vocabulary.added[word]]
        get_rank = self._rank_of_pair.get
        merges = self._vocabulary.merges
        end = len(word)
        # None marks positions consumed by a merge and the end of the word; it matches no merge.
        tokens = [*map(self._vocabulary.byte_tokens.__getitem__, word), None]
        prev_pos = [end, *range(end)]
        next_pos = list(range(1, end + 2))
        ranks = enumerate(map(get_rank, zip(tokens, tokens[1:], strict=False)))
        heap = sorted((rank, pos) for pos, rank in ranks if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            left, right, merged = merges[rank]
            if tokens[pos] != left or tokens[next_pos[pos]] != right:
                continue
            tokens[pos], tokens[next_pos[pos]] = merged, None
            next_pos[pos] = successor = next_pos[next_pos[pos]]
            prev_pos[successor] = pos
            if (rank := get_rank((tokens[prev_pos[pos]], merged))) is not None:
                heapq.heappush(heap, (rank, prev_pos[pos]))
            if (rank := get_rank((merged, tokens[successor]))) is not None:
                heapq.heappush(heap, (rank, pos))
        return [token for token in tokens if token is not None]

    def _longest_tokens(self, data: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each byte, using a vectorized trie traversal."""
        longest = np.zeros(len(data), TOKEN_ID_DTYPE)
        positions = np.arange(len(data))
        nodes, depth = np.zeros(len(data), np.int64), 0
        while len(positions):
            nodes = (
                self._trie_edges.get_indexer(nodes << 8 | data[positions + depth]) + 1
            )
            tokens = self._token_at_node[nodes]
            longest[positions[tokens >= 0]] = tokens[tokens >= 0]
            depth += 1
            is_active = (nodes > 0) & (positions + depth < word_ends[positions])
            positions = positions[is_active]
            nodes = nodes[is_active]
        return longest

    def _build_trie(self) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of the tokens BPE can produce. Edge i, a (node, byte) key, leads to node i + 1."""
        reachable = set(self._vocabulary.byte_tokens)
        applicable = self.compatible(
            self._lefts, self._rights, np.arange(len(self._lefts))
        )
        for (left, right, merged), is_applicable in zip(
            self._vocabulary.merges, applicable, strict=True
        ):
            if is_applicable and left in reachable and right in reachable:
                reachable.add(merged)
        children, tokens = {}, {}
        for token in reachable:
            node = 0
            for byte in self._vocabulary.token_bytes[token]:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            tokens[node] = token
        token_at_node = np.full(len(children) + 1, -1)
        token_at_node[list(tokens)] = list(tokens.values())
        return pd.Index(np.fromiter(children, np.int64)), token_at_node

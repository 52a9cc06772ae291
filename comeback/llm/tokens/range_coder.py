"""Arithmetic coding of symbols under an adaptive mix of order-0, order-1 and order-2 predictions.

Coding one symbol at a time is far too slow in Python, so the input is split into contiguous lanes.
Each lane has its own range coder, all lanes advance in lockstep as one vectorized operation, and
they update a shared model after each step. The model uses only integer arithmetic, so decoding is
deterministic across machines.
"""

from math import isqrt

import numpy as np

MAX_LANES = 7000
MAX_ALPHABET = 2**20

_MIN_LANE_LENGTH = 128
_WEIGHT_BITS = 8
_CONTEXT_BITS = 16
# The predicted symbol is packed above these state bits. They record whether the order-2 prediction
# was last correct (1), whether both predictions agree (2), and the order-1 vote count (4, 8 or 12).
_STATE_BITS = 4
_AGREE, _VOTE, _ALL_VOTES = 2, 4, 12
# Warm-up steps that always update the counts, regardless of the update interval.
_FIRST_STEPS = 16
# The coder uses a 62-bit window and renormalizes by one word when its range drops below 30 bits.
_WORD_BITS, _REST_BITS = 32, 30
_FULL_RANGE = 2 ** (_WORD_BITS + _REST_BITS)


def encode(symbols: np.ndarray, alphabet_size: int) -> bytes:
    """Compress a non-empty array of symbols in `[0, alphabet_size)`, using a fresh model."""
    n_lanes, n_steps = _lane_shape(len(symbols))
    padded = np.zeros(n_lanes * n_steps, np.int32)
    padded[: len(symbols)] = symbols
    model = _MixtureModel(alphabet_size, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, _FULL_RANGE, np.int64)
    words, word_lanes = [], []

    for step_symbols in np.ascontiguousarray(padded.reshape(n_lanes, n_steps).T):
        model.predict()
        start, size = model.observe(step_symbols)
        width >>= model.total_bits
        low += width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < 2**_REST_BITS)
        renorm_low = low[renorm_lanes]
        words.append(renorm_low >> _REST_BITS)
        word_lanes.append(renorm_lanes.astype(np.uint16))
        low[renorm_lanes] = (renorm_low & (2**_REST_BITS - 1)) << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS

    # Flush: one more word, padded with zeros, identifies a value within each lane's final range.
    words.append((low + 2**_REST_BITS - 1) >> _REST_BITS)
    lanes = np.concatenate([*word_lanes, np.arange(n_lanes, dtype=np.uint16)])
    stream = _propagate_carries(np.concatenate(words)[np.argsort(lanes, kind="stable")])
    n_words = np.bincount(lanes).astype(_length_dtype(n_steps))
    return n_words.tobytes() + stream.astype("<u4").tobytes()


def decode(
    encoded: bytes, n_symbols: int, alphabet_size: int, update_interval: int = 1
) -> np.ndarray:
    """Decompress the output of `encode`. Only legacy formats need to set `update_interval`."""
    n_lanes, n_steps = _lane_shape(n_symbols)
    n_words = np.frombuffer(encoded, _length_dtype(n_steps), n_lanes)
    ends = np.cumsum(n_words, dtype=np.int64)
    stream = np.insert(
        np.frombuffer(encoded, "<u4", offset=n_words.nbytes).astype(np.int64), ends, 0
    )
    cursor = ends - n_words + np.arange(n_lanes)
    windows = stream[:-1] << _REST_BITS | stream[1:] >> (_WORD_BITS - _REST_BITS)
    code = windows[cursor]
    width = np.full(n_lanes, _FULL_RANGE, np.int64)
    refills = windows.astype(np.uint32)
    model = _MixtureModel(alphabet_size, n_lanes, update_interval)
    symbols = np.empty((n_steps, n_lanes), np.int32)

    for step_symbols in symbols:
        model.predict()
        width >>= model.total_bits
        step_symbols[:] = model.symbol_at((code // width).astype(np.int32))
        start, size = model.observe(step_symbols)
        code -= width * start
        width *= size
        renorm_lanes = np.flatnonzero(width < 2**_REST_BITS)
        cursor[renorm_lanes] = next_cursor = cursor[renorm_lanes] + 1
        code[renorm_lanes] = code[renorm_lanes] << _WORD_BITS | refills[next_cursor]
        width[renorm_lanes] <<= _WORD_BITS
    return symbols.T.ravel()[:n_symbols]


class _MixtureModel:
    """Per-lane next-symbol distributions, each with a total mass of at most `2 ** total_bits`.

    Order 0 uses the symbol frequencies seen so far. Order 1 predicts the usual successor of the
    previous symbol by majority vote. Order 2 predicts the most recent successor of the previous two
    symbols, which captures repeated passages. The three are mixed linearly, with weights learned
    separately for each confidence and agreement state.
    """

    def __init__(self, alphabet_size: int, n_lanes: int, update_interval: int = 1):
        if alphabet_size > MAX_ALPHABET:
            raise ValueError(
                f"A block can hold {MAX_ALPHABET} distinct ids, not {alphabet_size}"
            )
        self._scale_bits = min(
            max(alphabet_size.bit_length() + 4, 16), _REST_BITS - _WEIGHT_BITS
        )
        self.total_bits = self._scale_bits + _WEIGHT_BITS
        self._after_one = np.zeros(alphabet_size, np.int32)
        self._after_two = np.zeros(2**_CONTEXT_BITS, np.int32)
        self._last_one = self._last_two = np.zeros(n_lanes, np.int64)
        self._counts = np.ones(alphabet_size, np.int64)
        # Per-state counts of which prediction was correct: neither, order 1, order 2 or both.
        self._outcomes = np.tile([16, 0, 0, 0], (2**_STATE_BITS, 1))
        self._n_steps = 0
        self._next_review = 1
        self._tally_every = update_interval
        self._review()

    def predict(self) -> None:
        """Compute each lane's distribution for the next step."""
        order1 = self._after_one.take(self._last_one)
        order2 = self._after_two.take(self._last_two)
        self._state = (order1 | order2).astype(np.uint8) & (2**_STATE_BITS - 1)
        order1 >>= _STATE_BITS
        order2 >>= _STATE_BITS
        self._first, self._second = order1, order2
        self._state |= (order1 == order2).view(np.uint8) * _AGREE
        weights = self._weights.take(self._state)
        self._base_weight, self._first_mass = weights & 0xFF, weights & ~0xFFFF
        weights &= 0xFF00
        weights <<= self._scale_bits - _WEIGHT_BITS
        self._second_mass = weights

    def symbol_at(self, cum_freq: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains `cum_freq`.

        Removes the order-1 and order-2 masses, then looks the result up in the order-0 table.
        """
        lower_mass = np.where(
            self._first < self._second, self._first_mass, self._second_mass
        )
        higher_mass = self._first_mass + self._second_mass - lower_mass
        for select, mass in ((np.minimum, lower_mass), (np.maximum, higher_mass)):
            start = self._starts.take(select(self._first, self._second))
            start *= self._base_weight
            np.minimum(start, cum_freq, out=start)
            cum_freq -= mass
            np.maximum(start, cum_freq, out=cum_freq)
        if self._owners is None:
            symbols = np.arange(
                len(self._sizes), dtype=np.min_scalar_type(len(self._sizes))
            )
            self._owners = symbols.repeat(self._sizes)
        cum_freq //= self._base_weight
        return self._owners.take(cum_freq)

    def observe(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval, and update the model."""
        indices = symbols.astype(np.int64)
        order1_hit = self._first == symbols
        order2_hit = self._second == symbols
        start = self._starts.take(indices)
        size = self._sizes.take(indices)
        start *= self._base_weight
        start += self._first_mass * (self._first < symbols)
        start += self._second_mass * (self._second < symbols)
        size *= self._base_weight
        size += self._first_mass * order1_hit
        size += self._second_mass * order2_hit

        self._after_two[self._last_two] = symbols << _STATE_BITS | order2_hit
        if self._n_steps < _FIRST_STEPS or self._n_steps % self._tally_every == 0:
            self._tally(symbols, order1_hit, order2_hit)
        self._last_two = self._last_one * 40_503
        self._last_two += indices
        self._last_two &= 2**_CONTEXT_BITS - 1
        self._last_one = indices
        self._n_steps += 1
        if self._n_steps == self._next_review:
            self._next_review += min(self._next_review, 128)
            self._review()
        return start, size

    def _tally(
        self, symbols: np.ndarray, order1_hit: np.ndarray, order2_hit: np.ndarray
    ) -> None:
        """Update counts and votes, replacing order-1 predictions that miss with no votes left."""
        votes = (self._state & _ALL_VOTES).astype(np.int32) + np.where(
            order1_hit, _VOTE, -_VOTE
        )
        updated = self._first << _STATE_BITS | np.minimum(votes, _ALL_VOTES)
        self._after_one[self._last_one] = np.where(
            votes < 0, symbols << _STATE_BITS, updated
        )
        self._counts += np.bincount(symbols, minlength=len(self._counts))
        outcomes = self._state * 4 + order2_hit.view(np.uint8) * 2 + order1_hit
        self._outcomes += np.bincount(outcomes, minlength=self._outcomes.size).reshape(
            -1, 4
        )

    def _review(self) -> None:
        """Rebuild the order-0 intervals and each state's three 8-bit weights from the counts."""
        free_mass = 2**self._scale_bits - len(self._counts)
        self._sizes = (1 + self._counts * free_mass // self._counts.sum()).astype(
            np.int32
        )
        self._starts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes
        self._owners = None

        _, order1, order2, both = self._outcomes.T
        total_weight = 2**_WEIGHT_BITS - 1
        n_observed = self._outcomes.sum(axis=1)
        order1 = order1 * total_weight // n_observed
        order2 = (order2 + both) * total_weight // n_observed
        weights = (
            order1 << self._scale_bits
            | order2 << _WEIGHT_BITS
            | total_weight - order1 - order2
        )
        self._weights = weights.astype(np.int32)


def _lane_shape(n_symbols: int) -> tuple[int, int]:
    """Return `(n_lanes, n_steps)`, balancing per-lane bytes against per-step interpreter time."""
    n_lanes = max(
        1, min(MAX_LANES, 6 * isqrt(n_symbols), n_symbols // _MIN_LANE_LENGTH)
    )
    return n_lanes, -(-n_symbols // n_lanes)


def _length_dtype(n_steps: int) -> np.dtype:
    return np.min_scalar_type(n_steps + 1).newbyteorder("<")


def _propagate_carries(words: np.ndarray) -> np.ndarray:
    """Carry each word's overflow into the previous word. A lane's first word never overflows."""
    overflowed = np.flatnonzero(words >= 2**_WORD_BITS)
    while len(overflowed):
        words[overflowed] -= 2**_WORD_BITS
        words[overflowed - 1] += 1
        overflowed = overflowed[words[overflowed - 1] >= 2**_WORD_BITS] - 1
    return words

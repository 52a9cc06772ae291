"""The pigeonhole filter for Jaccard similarity (Deng, Li, Wen and Feng, 2015).

Two sets with a similarity of at least t differ in at most d = s(1 - t)/t elements, where s is the
size of the smaller set. Elements are hash-partitioned into more than d segments, so two similar
sets must be identical in at least one segment. More generally, if each segment has an allowance of
0, 1 or 2 and the allowances sum to d + 1, the sets differ in some segment by less than its allowance.

Sets of similar size must use the same segments. Sizes are therefore bucketed into bands, and each
pair is searched for in the band of its smaller set.
"""

import math
from bisect import bisect_left
from fractions import Fraction

import numpy as np

from comeback.llm.duplicates.shingles import mix_hashes

_BAND_RATIO = Fraction(8, 5)
# Extra segments beyond the required d + 1 let a set skip its most frequent ones.
_EXTRA_SEGMENT_RATIO = Fraction(1, 8)


class PartitionScheme:
    """Size bands and their segments for a given similarity threshold."""

    def __init__(self, threshold: Fraction):
        self._over, self._under = threshold.as_integer_ratio()
        self._largest_sizes = [1]
        while self._largest_sizes[-1] < 2**40:
            growth_factor = max(_BAND_RATIO, 1 / threshold)
            self._largest_sizes.append(
                math.ceil(self._largest_sizes[-1] * growth_factor)
            )
        self.n_segments = [
            math.ceil((1 + _EXTRA_SEGMENT_RATIO) * self.allowance(size, band))
            for band, size in enumerate(self._largest_sizes)
        ]

    def bands(self, size: int) -> range:
        """Return the one or two bands in which a set can have matches, ending with its own."""
        min_match_size = -(-size * self._over // self._under)
        min_band, own_band = (
            bisect_left(self._largest_sizes, n) for n in (min_match_size, size)
        )
        return range(min_band, own_band + 1)

    def allowance(self, size: int, band: int) -> int:
        """Return d + 1, where d bounds the symmetric difference from any match in the band."""
        return (
            min(size, self._largest_sizes[band])
            * (self._under - self._over)
            // self._over
            + 1
        )

    def signatures(
        self, elements: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each segment of the set and the segment index of each element.

        The hash is additive, so subtracting an element gives the hash of its segment without it.
        """
        n_segments = self.n_segments[band]
        segment_ids = ((elements >> 32) * np.uint64(n_segments) >> 32).view(np.int64)
        segment_hashes = mix_hashes(
            mix_hashes(
                np.arange(n_segments, dtype=np.uint64) + np.uint64(band + 1 << 40)
            )
        )
        np.add.at(segment_hashes, segment_ids, elements)
        return segment_hashes, segment_ids

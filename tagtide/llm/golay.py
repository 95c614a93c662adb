"""Fuzzy hashing with the perfect binary Golay code.

The 4,096 codewords of the (23, 12) code partition all 23-bit words into Hamming balls of radius
three, so decoding hashes a word to a 12-bit index that is stable under most small changes. A word
on the boundary of its ball is one bit away from five other balls, whose indices are extra keys.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
CHECK_BITS = WORD_BITS - INDEX_BITS
MAX_KEYS = 6

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b1100_0111_0101


class GolayHash:
    """Table-driven decoder for arrays of words that use at most their lowest ``width`` bits."""

    def __init__(self, width: int = WORD_BITS):
        checks = np.arange(2**INDEX_BITS) << CHECK_BITS
        for bit in reversed(range(CHECK_BITS, WORD_BITS)):
            checks ^= (checks >> bit & 1) * (GENERATOR << bit - CHECK_BITS)
        self._checks = checks

        bit_masks = [1 << bit for bit in range(WORD_BITS)]
        errors = np.array(
            [sum(bits) for n in range(4) for bits in combinations(bit_masks, n)]
        )
        error_by_syndrome = errors[np.argsort(self._syndromes(errors))]

        # For each syndrome, precompute the index corrections for a word and its one-bit neighbours.
        flips = np.array(bit_masks[:width])
        neighbour_errors = (
            flips
            ^ error_by_syndrome[self._syndromes(error_by_syndrome[:, None] ^ flips)]
        )
        self._corrections = np.repeat(
            error_by_syndrome[:, None] >> CHECK_BITS, MAX_KEYS, axis=1
        )
        for corrections, candidates in zip(
            self._corrections, neighbour_errors >> CHECK_BITS, strict=True
        ):
            alternatives = sorted(set(candidates.tolist()) - {corrections[0]})
            corrections[1 : 1 + len(alternatives)] = alternatives

    def keys(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of codeword indices per word (its own first) and a mask selecting the keys.

        Two words that differ in at most one bit share a key. If they lie in different balls, each
        row contains the other's index, so only the word with the lower index needs the extra key.
        This leaves about three keys per word.
        """
        indices = (words >> CHECK_BITS)[:, None] ^ self._corrections[
            self._syndromes(words)
        ]
        is_key = indices > indices[:, :1]
        is_key[:, 0] = True
        return indices, is_key

    def _syndromes(self, words: np.ndarray) -> np.ndarray:
        return self._checks[words >> CHECK_BITS] ^ (words & 2**CHECK_BITS - 1)

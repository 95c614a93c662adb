"""Re-Pair compression of a sequence of token ids, based on Larsson and Moffat (2000).

Frequent pairs of adjacent symbols are repeatedly replaced by new symbols. Instead of one pair at
a time, each pass replaces all frequent pairs that do not overlap a more frequent one, so the pass
can be vectorised with NumPy.
"""

import io
from dataclasses import dataclass

import numpy as np

from tagtide.llm.tokens import ID_TYPE

# A rule is stored as three numbers, so it only saves space when used at least four times.
MIN_USES = 4
# Compression stops after the first pass that shortens the sequence by less than this fraction.
MIN_GAIN = 0.02

# Odd multipliers used to hash pairs into the count table.
_HASH_MULTIPLIERS = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77)
_MAX_TABLE_BITS = 22


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence of ``symbols`` and the rules that expand them.

    A symbol below ``len(terminals)`` is an index into ``terminals``. The n-th nonterminal symbol
    represents ``left[n]`` followed by ``right[n]``, and expands to ``lengths[n]`` ids.
    """

    terminals: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> "Grammar":
        """Compress ``ids`` into a grammar."""
        terminals = np.flatnonzero(np.bincount(ids))
        id_to_symbol = np.zeros(terminals.max(initial=0) + 1, np.uint32)
        id_to_symbol[terminals] = np.arange(len(terminals))
        symbols = id_to_symbol.take(ids)

        left = right = np.empty(0, np.uint32)
        lengths = np.ones(len(terminals), np.int64)
        while (prev_length := len(symbols)) > MIN_USES:
            symbols, new_left, new_right = _replace_pairs(symbols, len(lengths))
            left = np.concatenate([left, new_left])
            right = np.concatenate([right, new_right])
            lengths = np.concatenate([lengths, lengths[new_left] + lengths[new_right]])
            if len(symbols) > (1 - MIN_GAIN) * prev_length:
                break
        return cls(terminals, left, right, lengths[len(terminals) :], symbols)

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the ids in ``[start, stop)``, expanding only the symbols that cover that range."""
        first_rule = len(self.terminals)
        lengths = np.concatenate([np.ones(first_rule, np.int64), self.lengths])
        offsets = np.concatenate([[0], np.cumsum(lengths.take(self.symbols))])
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        if start >= stop:
            return np.empty(0, ID_TYPE)
        low = np.searchsorted(offsets, start, "right") - 1
        high = np.searchsorted(offsets, stop)

        # Each nonterminal is overwritten by its left symbol until only terminals remain.
        out = np.empty(offsets[high] - offsets[low], np.uint32)
        symbols = self.symbols[low:high]
        positions = offsets[low:high] - offsets[low]
        while len(symbols):
            out[positions] = symbols
            pending = np.flatnonzero(symbols >= first_rule)
            rules = symbols.take(pending).astype(np.intp) - first_rule
            positions = positions.take(pending)
            left = self.left.take(rules)
            symbols = np.concatenate([left, self.right.take(rules)])
            positions = np.concatenate([positions, positions + lengths.take(left)])
        return self.terminals.astype(ID_TYPE).take(
            out[start - offsets[low] : stop - offsets[low]]
        )

    def to_bytes(self) -> bytes:
        """Serialise the five arrays in ``.npy`` format, each with the smallest dtype that fits."""
        buffer = io.BytesIO()
        for values in (
            self.terminals,
            self.left,
            self.right,
            self.lengths,
            self.symbols,
        ):
            np.save(buffer, values.astype(np.min_scalar_type(values.max(initial=0))))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "Grammar":
        """Deserialise a grammar written by :meth:`to_bytes`."""
        buffer = io.BytesIO(content)
        return cls(*(np.load(buffer) for _ in range(5)))


def _replace_pairs(
    symbols: np.ndarray, next_symbol: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one pass and return the shortened sequence and the new rules' left and right symbols."""
    ranks = _frequency_ranks(symbols)
    positions = _select_pair_positions(ranks)
    n_ranks = int(ranks.max()) + 1
    ranks = ranks.take(positions).astype(np.intp)
    pair_left = symbols.take(positions)
    pair_right = symbols[1:].take(positions)

    # Pairs with colliding hashes share a rank. Keep one pair per rank and count only its uses.
    left = np.empty(n_ranks, np.uint32)
    right = np.empty(n_ranks, np.uint32)
    left[ranks], right[ranks] = pair_left, pair_right
    ranks *= (left.take(ranks) == pair_left) & (right.take(ranks) == pair_right)
    rules = np.flatnonzero(np.bincount(ranks)[1:] >= MIN_USES) + 1

    new_symbols = np.zeros(n_ranks, np.uint32)
    new_symbols[rules] = np.arange(next_symbol, next_symbol + len(rules))
    new_symbols = new_symbols.take(ranks)
    keep_mask = np.ones(len(symbols), bool)
    keep_mask[1:][positions] = new_symbols == 0
    symbols[positions] = np.maximum(pair_left, new_symbols)
    return symbols.take(np.flatnonzero(keep_mask)), left.take(rules), right.take(rules)


def _frequency_ranks(symbols: np.ndarray) -> np.ndarray:
    """Rank the pair at each position by ascending frequency. Rare pairs get rank 0."""
    bits = min(len(symbols).bit_length() + 1, _MAX_TABLE_BITS)
    slots = (symbols[:-1] * _HASH_MULTIPLIERS[0] ^ symbols[1:]) * _HASH_MULTIPLIERS[
        1
    ] >> np.uint32(32 - bits)
    slots = slots.astype(np.intp)
    counts = np.bincount(slots)
    frequent = np.flatnonzero(counts >= MIN_USES)
    ranks = np.zeros(len(counts), np.min_scalar_type(len(frequent)))
    ranks[frequent[np.argsort(counts[frequent], kind="stable")]] = (
        np.arange(len(frequent)) + 1
    )
    return ranks.take(slots)


def _select_pair_positions(ranks: np.ndarray) -> np.ndarray:
    """Return start positions of non-overlapping frequent pairs whose rank is a local maximum."""
    selected = ranks > 0
    selected[1:] &= ranks[1:] >= ranks[:-1]
    selected[:-1] &= ranks[:-1] >= ranks[1:]

    # Overlapping pairs tie in a run such as "aaaa", so select every other one.
    tied = np.flatnonzero(selected[1:] & selected[:-1]) + 1
    run_starts = np.maximum.accumulate(np.where(np.diff(tied, prepend=-1) > 1, tied, 0))
    selected[tied[(tied - run_starts) % 2 == 0]] = False
    return np.flatnonzero(selected)

"""Recompression (Jeż, 2015): parse the interiors of equal substrings identically.

Each round replaces every run of one symbol with a new symbol (block compression). It then
partitions the alphabet into left and right symbols and replaces every adjacent left-right pair
(pair compression). A symbol's ID is a hash of what it replaces, and its side is a hash of its ID
and the round number. All tasks therefore assign the same IDs without a shared dictionary, and only
the ends of a substring depend on the surrounding context.
"""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import (
    RangeHasher,
    run_start_mask,
    combine_hashes,
    run_lengths,
    run_starts,
)


def max_rounds_for_width(width: int) -> int:
    """Return the most rounds that leave a window of varied tokens about three interior symbols."""
    n_rounds, interior_size = 0, float(width)
    # Each round drops one run from each end and pairs half of the remaining symbols.
    while (interior_size := (interior_size - 2) * 0.75 - 0.5) >= 3:
        n_rounds += 1
    return n_rounds


def compute_window_anchors(
    token_hashes: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Compute an anchor hash for each window from the longest top-level symbol inside it.

    Equal windows get equal anchors, and overlapping windows often do. A window with no interior
    symbols left, such as a single run, is hashed in full.
    """
    n_rounds = max_rounds_for_width(width)
    window_ids = np.arange(len(window_starts))
    parse = _Parse(
        token_hashes,
        np.arange(len(token_hashes)),
        window_ids,
        window_starts,
        window_starts + width - 1,
    )
    for round_number in range(n_rounds):
        parse = parse.with_runs_named().with_pairs_named(round_number)

    # Each round adds a token of margin between the interior and the window's ends. Those tokens
    # also match in equal windows, and including them makes a short symbol's anchor more selective.
    hash_range = RangeHasher(token_hashes)
    lengths = run_lengths(parse.starts, len(token_hashes))
    longest_symbols = parse.longest_inside(lengths)
    change_indices = run_starts(longest_symbols)
    symbols = longest_symbols[change_indices]
    starts = parse.starts[symbols]
    context_hashes = hash_range(starts - n_rounds, starts + lengths[symbols] + n_rounds)
    symbol_anchors = combine_hashes(parse.names[symbols], context_hashes).repeat(
        run_lengths(change_indices, len(longest_symbols))
    )

    anchors = np.empty(len(window_starts), np.uint64)
    anchors[parse.windows] = symbol_anchors
    fallback_ids = np.delete(window_ids, parse.windows)
    anchors[fallback_ids] = hash_range(
        window_starts[fallback_ids], window_starts[fallback_ids] + width
    )
    return anchors


@dataclass(frozen=True)
class _Parse:
    """Symbol IDs and token offsets, plus the inclusive interior bounds of each remaining window."""

    names: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def with_runs_named(self) -> "_Parse":
        is_start = run_start_mask(self.names)
        start_indices = np.flatnonzero(is_start)
        new_indices = is_start.cumsum() - 1
        symbol_ids = self.names[start_indices]
        counts = run_lengths(start_indices, len(is_start))
        runs = np.flatnonzero(counts > 1)
        symbol_ids[runs] = combine_hashes(symbol_ids[runs], counts[runs])
        # Exclude the first and last run of each interior, since they may extend beyond it.
        return self._next(
            symbol_ids,
            start_indices,
            new_indices[self.lows] + 1,
            new_indices[self.highs] - 1,
        )

    def with_pairs_named(self, round_number: int) -> "_Parse":
        is_left = combine_hashes(self.names, -1 - round_number).view(np.int64) < 0
        pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
        symbol_ids = self.names.copy()
        is_start = np.ones(len(is_left), bool)
        symbol_ids[pair_starts] = combine_hashes(
            symbol_ids[pair_starts], symbol_ids[pair_starts + 1]
        )
        is_start[pair_starts + 1] = False
        start_indices = np.flatnonzero(is_start)
        new_indices = is_start.cumsum() - 1
        # Exclude a leading right symbol or trailing left symbol, which may pair across the boundary.
        lows = new_indices[self.lows] + ~is_left[self.lows]
        highs = new_indices[self.highs] - is_left[self.highs]
        return self._next(symbol_ids[start_indices], start_indices, lows, highs)

    def _next(
        self,
        symbol_ids: np.ndarray,
        start_indices: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
    ) -> "_Parse":
        has_interior = lows <= highs
        return _Parse(
            symbol_ids,
            self.starts[start_indices],
            self.windows[has_interior],
            lows[has_interior],
            highs[has_interior],
        )

    def longest_inside(self, lengths: np.ndarray) -> np.ndarray:
        """Find each window's longest interior symbol, breaking ties by ID, then earliest position."""
        priority = (self.names >> 44).astype(np.int64) - (
            np.minimum(lengths, 1023) << 20
        )
        sort_keys = np.append((priority << 32) + np.arange(len(lengths)), 0)
        change_indices = run_starts(self.lows, self.highs)
        bounds = np.column_stack(
            [self.lows[change_indices], self.highs[change_indices] + 1]
        ).ravel()
        best_indices = np.minimum.reduceat(sort_keys, bounds)[::2] & 0xFFFFFFFF
        return best_indices.repeat(run_lengths(change_indices, len(self.lows)))

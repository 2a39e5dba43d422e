"""Build suffix arrays for many short texts with GSACA (Baier, "Linear-time Suffix Sorting", 2016).

Suffixes are initially grouped by their first byte. Phase one processes the groups in descending
order. By the time a group is processed, its suffixes share their longest Lyndon prefix. That prefix
is appended to the context of each one's previous smaller suffix, which moves up into a new
subgroup. Phase two induces the order within each group from the order of the suffixes that follow
those prefixes. The algorithm needs no recursion or symbol renaming.

Both phases are sequential within a text, so they are vectorized across texts with NumPy: each step
processes the next group, or the next suffix, of all texts at once.
"""

import numpy as np

from tallyhouse.llm.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    run_lengths,
    run_starts,
)
from tallyhouse.llm.texts import Texts


def build_suffix_arrays(texts: Texts) -> np.ndarray:
    """Return the concatenated per-text suffix arrays, as offsets into ``texts.data``."""
    groups = _SuffixGroups(texts)
    groups.refine()
    suffix_array = groups.emit()
    # Drop the sentinels, which sort first, and adjust the offsets to match.
    return np.delete(suffix_array - counts_to_segment_ids(groups.sizes), groups.firsts)


class _SuffixGroups:
    """Ordered groups of suffixes of sentinel-terminated texts.

    A group is a range of the final suffix array, identified by its start index. All its suffixes
    begin with the same Lyndon word, called the group's context.
    """

    def __init__(self, texts: Texts) -> None:
        self.sizes = texts.lengths + 1
        self.firsts = counts_to_offsets(self.sizes)[:-1]
        n_suffixes = int(self.sizes.sum())
        symbols = np.frombuffer(texts.data, np.uint8).astype(np.int16) + 1
        keys = counts_to_segment_ids(self.sizes) * 257 + np.insert(
            symbols, texts.offsets[1:], 0
        )
        keys <<= 32
        keys += np.arange(n_suffixes)
        keys.sort()
        group_starts = run_starts(keys >> 32)

        def allocate_table() -> np.ndarray:
            return np.empty(n_suffixes + 1, np.int32)

        self._group_of = allocate_table()
        self._group_end = allocate_table()
        self._group_ending_at = allocate_table()
        # Member lists are written when a group is created. Stale entries are skipped on read.
        self._lists = np.empty(2 * n_suffixes, np.int32)
        self._list_start = allocate_table()
        self._list_length = allocate_table()
        self._listed = 0
        self._add_groups(keys & 0xFFFFFFFF, group_starts, group_starts)
        self._context_end = np.arange(1, n_suffixes + 1, dtype=np.int32)
        # For each position, the suffix with the longest context that ends just before it.
        self._context_before = np.arange(-1, n_suffixes, dtype=np.int32)

    def refine(self) -> None:
        """Split the groups until each context is its suffixes' longest Lyndon prefix."""
        text_starts = self.firsts
        cursors = self.firsts + self.sizes
        while len(cursors := cursors[(is_active := cursors > text_starts + 1)]):
            text_starts = text_starts[is_active]
            cursors = self._group_ending_at.take(cursors)
            members, lower_bounds = self._members(cursors, text_starts)

            # Members with adjacent contexts share the same previous smaller suffix.
            predecessors = self._context_before.take(members)
            is_run_start = np.ones(len(members), bool)
            np.not_equal(predecessors[1:], members[:-1], out=is_run_start[1:])
            start_indices = is_run_start.nonzero()[0]
            counts = run_lengths(start_indices, len(members))
            prev_smaller = predecessors.take(start_indices).astype(np.int64)
            context_ends = self._context_end.take(
                members.take(start_indices + counts - 1)
            )
            self._context_before[context_ends] = prev_smaller

            in_bounds = prev_smaller >= lower_bounds.take(start_indices)
            prev_smaller = prev_smaller[in_bounds]
            self._context_end[prev_smaller] = context_ends[in_bounds]
            self._move_up(prev_smaller, counts[in_bounds])

    def emit(self) -> np.ndarray:
        """Return the sorted suffixes. Each suffix induces those whose contexts end at its start."""
        context_ends = self._context_end
        sentinels = self.firsts + self.sizes - 1
        context_ends[sentinels] = len(context_ends)
        suffixes_by_end = (
            np.sort(
                (context_ends.astype(np.int64) << 32) + np.arange(len(context_ends))
            )
        ).astype(np.int32)
        offsets = counts_to_offsets(np.bincount(context_ends))
        suffix_array = np.empty(len(context_ends), np.int32)
        suffix_array[self.firsts] = sentinels
        next_free_index = np.arange(len(context_ends), dtype=np.int32)

        size_order = np.argsort(self.sizes)
        text_starts = self.firsts[size_order]
        sizes = self.sizes[size_order]
        for rank, n_finished in enumerate(
            sizes.searchsorted(np.arange(sizes.max(initial=0)), "right")
        ):
            current_suffixes = suffix_array.take(
                text_starts[n_finished:] + rank
            ).astype(np.int64)
            starts = offsets.take(current_suffixes)
            induced_suffixes = suffixes_by_end.take(
                concat_ranges(starts, offsets.take(current_suffixes + 1) - starts)
            )
            group_ids = self._group_of.take(induced_suffixes).astype(np.int64)
            target_indices = next_free_index.take(group_ids)
            suffix_array[target_indices] = induced_suffixes
            next_free_index[group_ids] = target_indices + 1
        return suffix_array

    def _members(
        self, group_ids: np.ndarray, text_starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each group's current suffixes in position order, with their texts' start offsets."""
        lengths = self._list_length.take(group_ids)
        suffixes = self._lists.take(
            concat_ranges(self._list_start.take(group_ids), lengths)
        ).astype(np.int64)
        is_member = self._group_of.take(suffixes) == group_ids.repeat(lengths)
        return suffixes[is_member], text_starts.repeat(lengths)[is_member]

    def _move_up(self, suffixes: np.ndarray, counts: np.ndarray) -> None:
        """Move suffixes to new subgroups at the end of their groups, ordered by context growth."""
        keys = (self._group_of.take(suffixes).astype(np.int64) << 32) + counts
        order = keys.argsort(kind="stable")
        keys = keys.take(order)
        runs = run_starts(keys >> 32)
        moved_counts = run_lengths(runs, len(keys))
        old_groups = keys.take(runs) >> 32
        split_points = self._group_end.take(old_groups) - moved_counts
        self._group_end[old_groups] = split_points
        is_nonempty = split_points > old_groups
        self._group_ending_at[split_points[is_nonempty]] = old_groups[is_nonempty]
        starts = run_starts(keys)
        self._add_groups(
            suffixes.take(order),
            starts,
            concat_ranges(split_points, moved_counts).take(starts),
        )

    def _add_groups(
        self, suffixes: np.ndarray, starts: np.ndarray, group_ids: np.ndarray
    ) -> None:
        """Split ``suffixes`` at ``starts`` and register each run under the corresponding group ID."""
        lengths = run_lengths(starts, len(suffixes))
        self._group_of[suffixes] = group_ids.repeat(lengths)
        self._group_end[group_ids] = group_ids + lengths
        self._group_ending_at[group_ids + lengths] = group_ids
        self._list_start[group_ids] = self._listed + starts
        self._list_length[group_ids] = lengths
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)

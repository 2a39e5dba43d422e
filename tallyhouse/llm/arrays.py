"""NumPy helpers for hashing and for ragged arrays stored as contiguous segments of a flat array."""

import numpy as np

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that each output bit depends on all input bits."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Combine existing hashes with new values into order-dependent hashes."""
    return mix64(
        hashes * GOLDEN_RATIO_64 + np.asarray(values).astype(np.uint64, copy=False)
    )


class RangeHasher:
    """Position-independent polynomial hash of any range of a hash sequence, in constant time."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(hashes), GOLDEN_RATIO_64).cumprod(), out=self._sums[1:]
        )
        self._shifts = np.full(len(hashes) + 1, _GOLDEN_RATIO_64_INVERSE).cumprod()

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.arange(len(counts)).repeat(counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    ends = counts.cumsum()
    shifts = (starts + counts - ends).repeat(counts)
    return shifts + np.arange(len(shifts))


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any key differs from its previous value."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return run_start_mask(*keys).nonzero()[0]


def run_lengths(starts: np.ndarray, total_length: int) -> np.ndarray:
    """Return the length of each run, given the start indices and the total length."""
    ends = np.empty_like(starts)
    ends[:-1] = starts[1:]
    ends[-1:] = total_length
    return ends - starts


def duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all duplicated values, and one representative per distinct value."""
    order = values.argsort()
    is_run_start = run_start_mask(values[order])
    is_duplicate = np.empty_like(is_run_start)
    is_representative = np.empty_like(is_run_start)
    is_duplicate[order] = ~(is_run_start & np.roll(is_run_start, -1))
    is_representative[order] = is_run_start
    return is_duplicate, is_representative


def min_by_label(labels: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value in its label's group. Labels are 0-based."""
    group_min = np.full(
        labels.max(initial=0) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(group_min, labels, values)
    return group_min[labels]

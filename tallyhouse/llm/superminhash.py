"""Vectorized word shingling and SuperMinHash signatures (Ertl, 2017) for a block of texts."""

import numpy as np

from tallyhouse.llm.arrays import (
    RangeHasher,
    run_start_mask,
    combine_hashes,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
)
from tallyhouse.llm.texts import Texts

SIGNATURE_SIZE = 180
# Maximum probability that two sets exactly at the similarity threshold share no LSH band.
MAX_FALSE_NEGATIVE_RATE = 1e-6

_EMPTY_SLOT = np.iinfo(np.uint64).max


def compute_shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and the shingle count per text.

    ASCII letters are lowercased. A text with fewer than ``width`` words produces a single shingle
    of all its words, and a text with no words produces none.
    """
    words = texts.lower().words()
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    text_ids = counts_to_segment_ids(counts)
    shingles = RangeHasher(words.hashes())(starts, starts + widths[text_ids])
    for text_shingles in np.split(shingles, counts_to_offsets(counts)[1:-1]):
        text_shingles.sort()
    is_first = run_start_mask(text_ids, shingles)
    return shingles[is_first], np.bincount(text_ids[is_first], minlength=len(counts))


def compute_signatures(
    elements: np.ndarray, counts: np.ndarray, size: int = SIGNATURE_SIZE
) -> np.ndarray:
    """Compute a SuperMinHash signature of ``size`` slots for each set.

    Two signatures match in a slot with probability equal to the Jaccard similarity of their sets.

    Each element generates its own permutation of the slots. The slot at rank ``j`` gets a candidate
    value of ``j`` plus a random fraction, and each slot keeps its minimum. An element has only one
    candidate per rank, so slots are spread more evenly across elements than in MinHash, which
    reduces variance. Permutations advance one rank at a time, and a set stops early once all its
    slots are filled, because later ranks cannot lower a minimum. A large set therefore costs one
    random draw per element.
    """
    signatures = np.full((len(counts), size), _EMPTY_SLOT, np.uint64)
    set_ids = counts_to_segment_ids(counts)

    def update_slots(
        active: np.ndarray, slots: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Update slot minimums and return a mask of elements whose set still has an empty slot."""
        np.minimum.at(signatures.reshape(-1), set_ids[active] * size + slots, values)
        return (signatures.max(axis=1) == _EMPTY_SLOT)[set_ids[active]]

    # Rank 0 needs no stored permutation, so one is only allocated for elements of small sets.
    swap_indices, values = _draw_permutation_step(elements, 0, size)
    active = np.flatnonzero(
        update_slots(np.arange(len(elements)), swap_indices, values)
    )
    permutations = np.tile(np.arange(size, dtype=np.min_scalar_type(size)), len(active))
    row_offsets = np.arange(len(active)) * size
    permutations[row_offsets + swap_indices[active]] = 0
    rank = 0
    while len(active):
        rank += 1
        swap_indices, values = _draw_permutation_step(elements[active], rank, size)
        slots = permutations[row_offsets + swap_indices]
        permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        still_active = update_slots(active, slots, values)
        active, row_offsets = active[still_active], row_offsets[still_active]
    return signatures


def _draw_permutation_step(
    elements: np.ndarray, rank: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's Fisher-Yates swap index and candidate slot value for ``rank``."""
    draws = combine_hashes(elements, rank)
    swap_indices = rank + ((draws & 0xFFFFFFFF) * (size - rank) >> 32).astype(np.int64)
    return swap_indices, (rank << 32) + (draws >> 32)


def choose_band_size(threshold: float) -> int:
    """Return the largest band size that meets ``MAX_FALSE_NEGATIVE_RATE``, or 1 if none does."""
    valid_sizes = [
        band_size
        for band_size in range(1, SIGNATURE_SIZE + 1)
        if (1 - threshold**band_size) ** (SIGNATURE_SIZE // band_size)
        <= MAX_FALSE_NEGATIVE_RATE
    ]
    return max(valid_sizes, default=1)


def compute_band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each signature into one LSH key per band of ``band_size`` slots."""
    n_bands = signatures.shape[1] // band_size
    keys = np.arange(n_bands, dtype=np.uint64)
    for slot in range(band_size):
        keys = combine_hashes(
            keys, signatures[:, slot : n_bands * band_size : band_size]
        )
    return keys

"""Minimal perfect hashing for NumPy arrays using hash and displace (Belazzougui et al., 2009)."""

import itertools

import numpy as np

from tallyhouse.llm.arrays import combine_hashes


class PerfectHash:
    """Maps ``n`` distinct 64-bit keys onto the slots 0 to ``n - 1``, without storing the keys.

    Keys are hashed into ``n`` buckets. In descending size order, each bucket is assigned a seed
    that maps its keys to free slots. Single-key buckets store a remaining slot directly, encoded
    as a negative number.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self._size = len(keys)
        if not self._size or len(np.unique(keys)) < self._size:
            raise ValueError("A perfect hash needs distinct keys, and at least one")
        self._seeds = np.zeros(self._size, np.int32)
        keys = keys[self._bucket(keys).argsort()]
        bucket_sizes = np.bincount(self._bucket(keys))[self._bucket(keys)]
        occupied = np.zeros(self._size, bool)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            self._displace(
                keys[bucket_sizes == bucket_size].reshape(-1, bucket_size), occupied
            )
        self._seeds[self._bucket(keys[bucket_sizes == 1])] = ~np.flatnonzero(~occupied)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot for each key. An unknown key collides with an arbitrary known key."""
        seeds = self._seeds[self._bucket(keys)]
        return np.where(seeds < 0, ~seeds, self._bucket(combine_hashes(keys, seeds)))

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return (keys % np.uint64(self._size)).astype(np.int64)

    def _displace(self, buckets: np.ndarray, occupied: np.ndarray) -> None:
        """Try successive seeds until every bucket (a row of keys) is placed without collisions."""
        for seed in itertools.count():
            slots = self._bucket(combine_hashes(buckets, seed))
            slot_counts = np.bincount(slots.ravel(), minlength=self._size) + occupied
            collision_free = (slot_counts[slots] == 1).all(axis=1)
            occupied[slots[collision_free]] = True
            self._seeds[self._bucket(buckets[collision_free, 0])] = seed
            buckets = buckets[~collision_free]
            if not len(buckets):
                return

"""The 3-wise filter from Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters" (2022)."""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from tillhouse.llm.arrays import mix64


@dataclass(frozen=True)
class FuseFilter:
    """A static filter for 64-bit keys: about nine bits per key, no false negatives and a 1/256 false positive rate."""

    seed: int
    segment_length: int
    table: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from `keys`, which may contain duplicates. Sizing follows the formulas in the paper."""
        keys = np.unique(keys)
        log_size = math.log(max(len(keys), 2))
        segment_length = 1 << min(int(log_size / math.log(3.33) + 2.25), 18)
        capacity = len(keys) * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
        for seed in count():
            num_segments = max(math.ceil(capacity / segment_length), 3) + seed // 4
            candidate = cls(
                seed, segment_length, np.zeros(num_segments * segment_length, np.uint8)
            )
            if candidate._fill(keys):
                return candidate

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is false for keys that are definitely not in the set."""
        slots, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.table[slots]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's slots in three consecutive segments, and the fingerprint their values must XOR to."""
        hashes = mix64(keys, self.seed)
        first_segment = (hashes >> 8) % (len(self.table) // self.segment_length - 2)
        offset_bits = mix64(hashes)
        slots = [
            (first_segment + i) * self.segment_length
            + (offset_bits >> 20 * i) % self.segment_length
            for i in range(3)
        ]
        return np.array(slots, np.int64), hashes.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots, then assign those slots in reverse order. Return False if any keys remain."""
        slots, fingerprints = self._locate(keys)
        key_counts = np.bincount(slots.ravel(), minlength=len(self.table))
        key_index_sums = np.zeros(len(self.table), np.int64)
        np.add.at(key_index_sums, slots.ravel(), np.tile(np.arange(len(keys)), 3))

        layers = []
        singleton_slots = np.flatnonzero(key_counts == 1)
        while len(singleton_slots):
            peeled, first_indices = np.unique(
                key_index_sums[singleton_slots], return_index=True
            )
            layers.append((peeled, singleton_slots[first_indices]))
            affected_slots = slots[:, peeled].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, np.tile(peeled, 3))
            singleton_slots = affected_slots[key_counts[affected_slots] == 1]
        for peeled, assigned_slots in reversed(layers):
            self.table[assigned_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.table[slots[:, peeled]]
            )
        return not key_counts.any()

"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts in a few bits per key.

A count is quantised to a level, 1 + floor(log2 count), and the key is inserted once for each level up to that one.
A lookup probes successive levels until it misses. False positives can overestimate a level, but it is never
underestimated.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from gridheat.llm.arrays import GOLDEN_GAMMA, hash_to_bucket, mix64, concat_ranges

EMPTY_SHARD = bytes(8)

# An entry's bits all lie in one 64-bit cell, so a probe takes one memory access. The false positive rate is about 1%.
_BITS_PER_ENTRY = 12
_BITS_SET = 5
_MAX_LEVEL = 63


@dataclass(frozen=True)
class FrequencyFilter:
    """A Bloom filter sharded by key range. `cells` holds the concatenated shards and `bounds` their offsets."""

    cells: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_shards(cls, shards: Iterable[bytes]) -> "FrequencyFilter":
        """Concatenate shards from `build_shard`, given in key range order."""
        cells, offsets = bytearray(), [0]
        for shard in shards:
            cells += shard
            offsets.append(len(cells) // 8)
        return cls(np.frombuffer(cells, np.uint64), np.array(offsets))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the level of each key, or 0 if it is absent."""
        shard_ids = hash_to_bucket(keys, len(self.bounds) - 1)
        offsets = self.bounds[shard_ids]
        n_cells = np.diff(self.bounds)[shard_ids]
        levels = np.zeros(len(keys), np.int8)
        active = np.arange(len(keys))
        for level in range(1, _MAX_LEVEL + 1):
            cell_indices, masks = _get_cells_and_masks(
                keys[active], np.array([level]), n_cells[active]
            )
            active = active[self.cells[offsets[active] + cell_indices] & masks == masks]
            if not len(active):
                break
            levels[active] = level
        return levels


def build_shard(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a filter shard sized for the given keys and counts, and return its cells as bytes."""
    levels = np.frexp(counts)[1]
    cells = np.zeros(levels.sum() * _BITS_PER_ENTRY // 64 + 1, np.uint64)
    np.bitwise_or.at(
        cells,
        *_get_cells_and_masks(
            np.repeat(keys, levels), concat_ranges(1, levels), len(cells)
        )
    )
    return cells.tobytes()


def key_in_shard(keys: np.ndarray) -> np.ndarray:
    """Return the low 32 bits of each key, used within a shard. The high 32 bits select the shard.

    At about a million keys per shard, truncation adds roughly one false positive for every twenty from the filter.
    """
    return keys.view(np.uint64) & 0xFFFFFFFF


def levels_to_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range: 0, 1, 2.5, 5.5 and so on."""
    return np.append(0, (3 * 2.0 ** np.arange(_MAX_LEVEL) - 1) / 2)[levels]


def _get_cells_and_masks(
    keys: np.ndarray, levels: np.ndarray, n_cells: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(key_in_shard(keys) + levels.view(np.uint64) * GOLDEN_GAMMA)
    masks = np.zeros(len(hashes), np.uint64)
    for i in range(_BITS_SET):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return hash_to_bucket(hashes, n_cells), masks

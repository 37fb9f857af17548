"""Minimal perfect hashing of 64-bit keys using hash and displace (Belazzougui et al., 2009).

``n`` keys are hashed into ``n`` buckets, and each bucket has a *pilot* that maps its keys to free slots. A positive
pilot seeds a second hash; a negative pilot encodes the slot of a single-key bucket. Unknown keys also map to a
slot, so callers must store the keys in slot order and verify each lookup.
"""

import numpy as np

from barframe.llm.words import GOLDEN_RATIO, mix64


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots so that ``lookup_slots`` maps the keys one-to-one onto ``range(len(keys))``. Keys must be distinct."""
    size = len(keys)
    pilots = np.zeros(size, np.int32)
    slot_owner = np.zeros(size, np.int64)
    is_occupied = np.zeros(size, bool)
    buckets = _hash_to_range(keys, 0, size)
    bucket_sizes = np.bincount(buckets, minlength=size)
    for bucket_size in range(bucket_sizes.max(initial=0), 1, -1):
        pending = np.flatnonzero(bucket_sizes[buckets] == bucket_size)
        pilot = 0
        while len(pending):
            pilot += 1
            slots = _hash_to_range(keys[pending], pilot, size)
            pending_buckets = buckets[pending]
            slot_owner[slots] = pending
            has_collision = is_occupied[slots] | (slot_owner[slots] != pending)
            can_place = ~np.isin(pending_buckets, pending_buckets[has_collision])
            pilots[pending_buckets[can_place]] = pilot
            is_occupied[slots[can_place]] = True
            pending = pending[~can_place]
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~is_occupied)
    return pilots


def lookup_slots(
    keys: np.ndarray,
    pilots: np.ndarray,
    offset: np.ndarray | int,
    size: np.ndarray | int,
) -> np.ndarray:
    """Return each key's slot. Tables may be concatenated; a key's table has ``size`` slots starting at ``offset``."""
    pilot = pilots[offset + _hash_to_range(keys, 0, size)]
    return offset + np.where(pilot < 0, ~pilot, _hash_to_range(keys, pilot, size))


def _hash_to_range(
    keys: np.ndarray, seed: np.ndarray | int, size: np.ndarray | int
) -> np.ndarray:
    hashes = mix64(
        keys.view(np.uint64) + np.atleast_1d(seed).astype(np.uint64) * GOLDEN_RATIO
    )
    return (hashes >> 33).view(np.int64) * size >> 31

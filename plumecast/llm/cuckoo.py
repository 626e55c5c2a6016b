"""A dynamically growing cuckoo filter over 64-bit hashes (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

import random

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 200
_TARGET_LOAD_FACTOR = 0.9
_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """Approximate set membership with deletion, using 16-bit fingerprints. There are no false negatives.

    When a table fills up, a larger one is appended without rehashing. Only keys that were added may be removed, and each
    only once; the caller must ensure this by keeping exact counts.
    """

    def __init__(self, tables: list[bytes] | None = None):
        self._tables = [
            np.frombuffer(table, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()
            for table in tables or []
        ]

    def to_bytes(self) -> list[bytes]:
        """Serialize the non-empty tables in the format the constructor accepts."""
        return [table.tobytes() for table in self._tables if table.any()]

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that may be in the filter. The false positive rate is about 1 in 8,000 per table."""
        found = np.zeros(len(keys), bool)
        for table in self._tables:
            for bucket in _candidate_buckets(keys, table):
                found |= (table[bucket] == _fingerprint(keys)[:, None]).any(axis=1)
        return found

    def add(self, keys: np.ndarray) -> None:
        for n_added, key in enumerate(keys.tolist()):
            if self._tables and _insert(self._tables[-1], key):
                continue
            min_buckets = (
                1
                << int(
                    (len(keys) - n_added) / _SLOTS_PER_BUCKET / _TARGET_LOAD_FACTOR
                ).bit_length()
            )
            self._tables.append(
                np.zeros(
                    (
                        max([min_buckets, *(2 * len(table) for table in self._tables)]),
                        _SLOTS_PER_BUCKET,
                    ),
                    "<u2",
                )
            )
            _insert(self._tables[-1], key)

    def remove(self, keys: np.ndarray) -> None:
        # Search larger tables first. A match there may belong to a colliding key, but the two keys then share enough
        # bits to collide in every smaller table too, so the entry left behind still matches the other key.
        for key in keys.tolist():
            candidates = (
                (table, bucket)
                for table in reversed(self._tables)
                for bucket in _candidate_buckets(key, table)
            )
            if not any(
                _replace(table[bucket], _fingerprint(key), 0)
                for table, bucket in candidates
            ):
                raise KeyError(key)


def _fingerprint[T: (int, np.ndarray)](key: T) -> T:
    """Return a fingerprint from 1 to 65,535; 0 is reserved for empty slots."""
    return (key >> 32) % 0xFFFF + 1


def _alternate_bucket[T: (int, np.ndarray)](
    bucket: T, fingerprint: T, table: np.ndarray
) -> T:
    return (bucket ^ fingerprint * _HASH_MULTIPLIER) % len(table)


def _candidate_buckets[T: (int, np.ndarray)](key: T, table: np.ndarray) -> tuple[T, T]:
    primary_bucket = key % len(table)
    return primary_bucket, _alternate_bucket(primary_bucket, _fingerprint(key), table)


def _replace(slots: np.ndarray, old: int, new: int) -> bool:
    fingerprints = slots.tolist()
    if old in fingerprints:
        slots[fingerprints.index(old)] = new
    return old in fingerprints


def _insert(table: np.ndarray, key: int) -> bool:
    """Insert a key, evicting entries to their alternate buckets. Roll back and return False if no empty slot is found."""
    fingerprint, (primary_bucket, bucket) = _fingerprint(key), _candidate_buckets(
        key, table
    )
    if _replace(table[primary_bucket], 0, fingerprint) or _replace(
        table[bucket], 0, fingerprint
    ):
        return True
    rng, evictions = random.Random(key), []
    for _ in range(_MAX_KICKS):
        slot = bucket, rng.randrange(_SLOTS_PER_BUCKET)
        evictions.append((slot, int(table[slot])))
        table[slot], fingerprint = fingerprint, int(table[slot])
        bucket = _alternate_bucket(bucket, fingerprint, table)
        if _replace(table[bucket], 0, fingerprint):
            return True
    for slot, evicted in reversed(evictions):
        table[slot] = evicted
    return False

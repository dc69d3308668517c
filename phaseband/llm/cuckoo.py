"""Cuckoo filter (Fan et al., 2014): set membership with false positives but no false negatives."""

from array import array
from collections.abc import Collection
from typing import Self

SLOTS_PER_BUCKET = 4
MIN_BUCKETS = 64
MAX_KICKS = 256


class CuckooFilter:
    """Stores each 16-bit fingerprint in one of two buckets; false positive rate is 1 in 8,000."""

    def __init__(self, content: bytes = bytes(2 * SLOTS_PER_BUCKET * MIN_BUCKETS)):
        self._slots = array("H", content)
        self._last_nest = len(self._slots) // SLOTS_PER_BUCKET - 1

    def __contains__(self, digest: bytes) -> bool:
        return self._slot_of(digest) is not None

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def insert(self, digest: bytes) -> bool:
        """Add a digest. False means overflow: a fingerprint was lost, so rebuild with ``resized``."""
        fingerprint, bucket = self._home(digest)
        for kick in range(MAX_KICKS):
            free_slot = self._find(0, bucket, self._other_nest(bucket, fingerprint))
            if free_slot is not None:
                self._slots[free_slot] = fingerprint
                return True
            victim_slot = (
                bucket * SLOTS_PER_BUCKET + (fingerprint + kick) % SLOTS_PER_BUCKET
            )
            fingerprint, self._slots[victim_slot] = (
                self._slots[victim_slot],
                fingerprint,
            )
            bucket = self._other_nest(bucket, fingerprint)
        return False

    def delete(self, digest: bytes) -> None:
        """Remove a digest that is known to have been inserted."""
        self._slots[self._slot_of(digest)] = 0

    def resized(self, digests: Collection[bytes]) -> Self:
        """Build a larger filter from the original digests, as fingerprints cannot be rehashed."""
        new_filter = self
        while True:
            new_filter = type(self)(bytes(2 * len(bytes(new_filter))))
            if all(map(new_filter.insert, digests)):
                return new_filter

    def _slot_of(self, digest: bytes) -> int | None:
        fingerprint, bucket = self._home(digest)
        return self._find(fingerprint, bucket, self._other_nest(bucket, fingerprint))

    def _home(self, digest: bytes) -> tuple[int, int]:
        """Return the fingerprint (never 0, which marks an empty slot) and the primary bucket."""
        return (
            int.from_bytes(digest[:2]) or 1,
            int.from_bytes(digest[2:8]) & self._last_nest,
        )

    def _other_nest(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * 0x9E3779B1 >> 8) & self._last_nest

    def _find(self, fingerprint: int, *buckets: int) -> int | None:
        for bucket in buckets:
            fingerprints = self._slots[
                bucket * SLOTS_PER_BUCKET : (bucket + 1) * SLOTS_PER_BUCKET
            ]
            if fingerprint in fingerprints:
                return bucket * SLOTS_PER_BUCKET + fingerprints.index(fingerprint)
        return None

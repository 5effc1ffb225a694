"""A cuckoo filter over 64-bit digests, and a reference-counted digest shard that uses it."""

from array import array
from collections.abc import Collection

SLOTS_PER_BUCKET = 4
_EMPTY_SLOT = 0
_MAX_EVICTIONS = 500
_HASH_MULTIPLIER = 0x9E3779B1


class CuckooFilter:
    """A filter with 16-bit fingerprints, no false negatives and about 1 in 8,000 false positives."""

    def __init__(self, slots: bytes):
        self._slots = array("H", slots)
        self._mask = len(self._slots) // SLOTS_PER_BUCKET - 1

    @classmethod
    def holding(cls, digests: Collection[int], num_buckets: int = 16) -> "CuckooFilter":
        """Build a filter, doubling ``num_buckets`` (a power of two) until all digests fit."""
        while True:
            cuckoo_filter = cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))
            if all(map(cuckoo_filter.insert, digests)):
                return cuckoo_filter
            num_buckets *= 2

    @property
    def buckets(self) -> int:
        return self._mask + 1

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: int) -> bool:
        fingerprint, candidate_buckets = self._locate(digest)
        return any(fingerprint in self._bucket(bucket) for bucket in candidate_buckets)

    def insert(self, digest: int) -> bool:
        """Add a digest. Returns False on overflow, which loses a fingerprint and requires a rebuild."""
        fingerprint, (bucket, alt_bucket) = self._locate(digest)
        if self._replace(alt_bucket, _EMPTY_SLOT, fingerprint):
            return True
        for eviction in range(_MAX_EVICTIONS):
            if self._replace(bucket, _EMPTY_SLOT, fingerprint):
                return True
            slot = (
                bucket * SLOTS_PER_BUCKET + (fingerprint + eviction) % SLOTS_PER_BUCKET
            )
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            bucket = self._other_bucket(bucket, fingerprint)
        return False

    def delete(self, digest: int) -> None:
        """Remove a digest, which must have been inserted previously."""
        fingerprint, (bucket, alt_bucket) = self._locate(digest)
        if not self._replace(bucket, fingerprint, _EMPTY_SLOT):
            self._replace(alt_bucket, fingerprint, _EMPTY_SLOT)

    def _locate(self, digest: int) -> tuple[int, tuple[int, int]]:
        """Return the fingerprint and both candidate buckets. The low 24 bits are reserved for sharding."""
        fingerprint = (digest >> 48) & 0xFFFF or 1
        bucket = (digest >> 24) & self._mask
        return fingerprint, (bucket, self._other_bucket(bucket, fingerprint))

    def _other_bucket(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * _HASH_MULTIPLIER >> 16)) & self._mask

    def _bucket(self, bucket: int) -> array:
        return self._slots[bucket * SLOTS_PER_BUCKET : (bucket + 1) * SLOTS_PER_BUCKET]

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        fingerprints = self._bucket(bucket)
        if old not in fingerprints:
            return False
        self._slots[bucket * SLOTS_PER_BUCKET + fingerprints.index(old)] = new
        return True


class DigestShard:
    """Digests and their reference counts. Stored keys are only checked on a filter hit."""

    def __init__(
        self, slots: bytes | None = None, copies: dict[int, int] | None = None
    ):
        self.copies = copies or {}
        self.filter = (
            CuckooFilter(slots) if slots else CuckooFilter.holding(self.copies)
        )

    def change(self, digest: int, delta: int) -> None:
        """Adjust a digest's count by ``delta``, removing the digest when its count reaches zero."""
        if digest in self.filter and digest in self.copies:
            self.copies[digest] += delta
            if self.copies[digest] <= 0:
                del self.copies[digest]
                self.filter.delete(digest)
        elif delta > 0:
            self.copies[digest] = delta
            if not self.filter.insert(digest):
                self.filter = CuckooFilter.holding(self.copies, 2 * self.filter.buckets)

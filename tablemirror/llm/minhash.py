"""MinHash signatures for tensored LSH banding (Andoni and Indyk, 2006; Christiani, 2019).

Standard banding computes independent minhashes for every hash table. Tensoring instead builds each
table's key by pairing a left half-key with a right half-key. With ``m`` half-keys per side, this
gives ``m * m`` tables for the hashing cost of ``m``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablemirror.llm.arrays import WordBatch, mix64

# Each 64-bit half-key packs 16 bits from each of four minhashes.
HASHES_PER_HALF_KEY = 4
HALF_KEY_BYTES = 8

_SHINGLE_BATCH_SIZE = 1024


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    ASCII letters are lowercased. Texts with fewer words yield one shingle; blank texts yield none.
    """
    words = WordBatch(pc.ascii_lower(texts))
    hashes, _ = words.window_hashes(shingle_size)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        sorted_hashes = np.sort(
            hashes[start : min(end, max(start + 1, end - shingle_size + 1))]
        )
        is_first = np.ones(len(sorted_hashes), bool)
        is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        shingle_sets.append(sorted_hashes[is_first])
    return shingle_sets


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Hash shingles into a bitmap of 8 to 16 bits per shingle, setting bits with an odd count."""
    n_bits = 8 << (len(shingles) - 1).bit_length()
    counts = np.bincount((shingles >> 32).view(np.int64) % n_bits, minlength=n_bits)
    return np.packbits(counts & 1).tobytes()


def symmetric_difference_lower_bound(bitmap_a: bytes, bitmap_b: bytes) -> int:
    """Return a tight, guaranteed lower bound on the size of two sets' symmetric difference.

    XORing the parity bitmaps cancels shared shingles, so each remaining bit implies an unshared
    shingle (Sandes et al., 2020). The longer bitmap is XOR-folded to the length of the shorter.
    """
    size = min(len(bitmap_a), len(bitmap_b))
    combined = bitmap_a + bitmap_b
    parity = 0
    for start in range(0, len(combined), size):
        parity ^= int.from_bytes(combined[start : start + size])
    return parity.bit_count()


@dataclass(frozen=True)
class LshBanding:
    """A tensored LSH scheme with ``half_keys`` half-keys on each of its left and right sides."""

    half_keys: int = 32

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets of this Jaccard similarity collide in any table."""
        return (1 - (1 - similarity**HASHES_PER_HALF_KEY) ** self.half_keys) ** 2

    def signature(self, shingles: np.ndarray, sides: int = 2) -> bytes:
        """Return a shingle set's left half-keys, followed by the right ones if ``sides`` is 2."""
        multipliers = self._factors[: sides * self.half_keys * HASHES_PER_HALF_KEY]
        odd_hashes = shingles.astype(np.uint32) | 1
        minhashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
            permuted = (
                multipliers[:, None] * odd_hashes[start : start + _SHINGLE_BATCH_SIZE]
            )
            np.minimum(minhashes, permuted.min(axis=1), out=minhashes)
        return (minhashes * np.uint32(0x9E3779B1) >> 16).astype("<u2").tobytes()

    def meet_first_in(
        self, band: int, signature: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return a mask of candidates that first collide with ``signature`` in left ``band``.

        This deduplicates pairs that share several left half-keys, so each is processed only once.
        """
        matches = candidates.view(np.uint64) == signature.view(np.uint64)
        return (
            matches[:, band]
            & matches[:, self.half_keys :].any(axis=1)
            & ~matches[:, :band].any(axis=1)
        )

    @cached_property
    def _factors(self) -> np.ndarray:
        """Odd multipliers that permute the odd 32-bit hashes, which are already random."""
        seeds = np.arange(
            1, 2 * self.half_keys * HASHES_PER_HALF_KEY + 1, dtype=np.uint64
        )
        return mix64(seeds).astype(np.uint32) | 1

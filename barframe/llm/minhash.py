"""b-bit MinHash sketches of texts (Li and König, 2010), and the exact Jaccard similarity that they estimate."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from barframe.llm.batches import group_into_lists
from barframe.llm.words import (
    NON_WHITESPACE_TABLE,
    GOLDEN_RATIO,
    Words,
    hash_ngrams,
    mix64,
)

SKETCH_SCHEMA = (
    "n_shingles long, digest binary, buckets array<long>, signature array<long>"
)

# A pair is pruned only if its estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 5

# Shingles are permuted in batches of this size to fit in the CPU cache.
_SHINGLES_PER_BATCH = 256


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and similarity checks for near-duplicate detection.

    Texts are split on ASCII whitespace, and A to Z are lowercased. Shingles are n-grams of ``shingle_words``
    words; a shorter text is a single shingle, and a text with no words has none. Two texts are near-duplicates
    if the Jaccard similarity of their shingle sets is at least ``similarity_pct`` per cent.

    A pair becomes a candidate if all ``band_rows`` MinHash values match in any of the ``bands``. With the defaults,
    the false negative rate is about four in a million at the threshold, and one in a billion at 85% similarity.
    """

    shingle_words: int = 5
    similarity_pct: int = 80
    bands: int = 54
    band_rows: int = 7
    bits: int = 2

    @property
    def permutations(self) -> int:
        """The number of MinHash values per text."""
        return self.bands * self.band_rows

    def shingle_hashes(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct 64-bit shingle hashes of each text in ascending order."""
        words = Words.of(texts, NON_WHITESPACE_TABLE)
        for word_hashes in np.split(words.hashes, words.offsets[1:-1]):
            shingles = np.sort(
                hash_ngrams(
                    word_hashes, min(self.shingle_words, max(len(word_hashes), 1))
                )
            )
            yield np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))

    def sketch(
        self, texts: pa.Array
    ) -> tuple[list[int], list[bytes], pa.ListArray, pa.ListArray]:
        """Compute the ``SKETCH_SCHEMA`` columns: shingle count, 128-bit set digest, band hashes, packed signature."""
        sizes, digests = [], []
        min_hashes = np.full(
            (len(texts), self.permutations), np.iinfo(np.uint32).max, np.uint32
        )
        for text_min_hashes, shingles in zip(min_hashes, self.shingle_hashes(texts)):
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            hashes32 = shingles.astype(np.uint32) | 1
            for start in range(0, len(hashes32), _SHINGLES_PER_BATCH):
                permuted = (
                    hashes32[start : start + _SHINGLES_PER_BATCH, None]
                    * self._multipliers
                )
                np.minimum(text_min_hashes, permuted.min(axis=0), out=text_min_hashes)
        # The low bits of a multiplicative hash are weak, so apply a bijective mix before truncating.
        mixed = mix64(min_hashes + self._seeds)
        buckets = mixed.reshape(len(texts), self.bands, self.band_rows).sum(axis=2)
        return (
            sizes,
            digests,
            _to_list_array(buckets),
            _to_list_array(self._packed(mixed)),
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from signatures along the last axis, correcting for random collisions."""
        diff_bits = (left ^ right).view(np.uint64)
        bit_planes = diff_bits.reshape(*diff_bits.shape[:-1], self.bits, -1)
        num_mismatches = np.bitwise_count(
            np.bitwise_or.reduce(bit_planes, axis=-2)
        ).sum(axis=-1)
        return (1 - num_mismatches / self.permutations - self._chance) / (
            1 - self._chance
        )

    def may_link(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the estimated similarity is high enough to warrant an exact comparison."""
        threshold = self.similarity_pct / 100
        match_probability = self._chance + (1 - self._chance) * threshold
        standard_error = np.sqrt(
            match_probability * (1 - match_probability) / self.permutations
        ) / (1 - self._chance)
        return (
            self.estimate(left, right) >= threshold - _STANDARD_ERRORS * standard_error
        )

    def shingle_set(self, text: bytes) -> set[bytes]:
        """Return the unhashed shingles of a UTF-8 encoded text."""
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def links(self, query: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Return which candidates are near-duplicates of ``query``. Each set is a non-empty array of shingle ids."""
        sizes = np.fromiter(map(len, candidates), np.int64)
        candidate_shingles = np.concatenate(candidates)
        in_query = np.zeros(max(query.max(), candidate_shingles.max()) + 1, bool)
        in_query[query] = True
        overlap = np.add.reduceat(
            in_query[candidate_shingles], np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return 100 * overlap >= self.similarity_pct * (len(query) + sizes - overlap)

    @property
    def _chance(self) -> float:
        return 0.5**self.bits

    @cached_property
    def _seeds(self) -> np.ndarray:
        return mix64(
            np.arange(1, self.permutations + 1, dtype=np.uint64) * GOLDEN_RATIO
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return self._seeds.astype(np.uint32) | 1

    def _packed(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack each retained bit into a bit plane of 64-bit words. Two MinHash values differ if any plane does."""
        padded = np.pad(min_hashes, ((0, 0), (0, -self.permutations % 64)))
        bit_planes = [
            np.packbits((padded >> bit & 1).astype(bool), axis=1)
            for bit in range(self.bits)
        ]
        return np.hstack(bit_planes).view(np.uint64)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    num_rows, num_cols = matrix.shape
    return group_into_lists(
        np.repeat(np.arange(num_rows), num_cols),
        matrix.view(np.int64).ravel(),
        num_rows,
    )

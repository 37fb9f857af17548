"""Vectorised tokenisation and n-gram hashing for batches of text, with no per-word Python loop."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from barframe.llm.batches import concat_bytes, split_bytes

_SPACE = string.whitespace.encode()
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)

# Each table maps a byte to a class. A word is a maximal run of bytes in the same non-zero class.
NON_WHITESPACE_TABLE = bytes(byte not in _SPACE for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte in _ALPHANUMERIC for byte in range(256))
WORD_PUNCTUATION_TABLE = bytes(
    a + b for a, b in zip(NON_WHITESPACE_TABLE, ALPHANUMERIC_TABLE)
)

# The constants of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so that any subset of the output bits can be used as a hash."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_ngrams(token_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` consecutive 64-bit hashes."""
    count = max(len(token_hashes) - length + 1, 0)
    hashes = token_hashes[:count]
    for offset in range(1, length):
        hashes = hashes * GOLDEN_RATIO + token_hashes[offset : offset + count]
    return mix64(hashes)


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words delimited by ASCII whitespace in each non-null text, without extracting them."""
    data, text_offsets = concat_bytes(texts)
    in_word = np.frombuffer(data.translate(NON_WHITESPACE_TABLE), bool)
    previous_in_word = np.append(False, in_word)
    previous_in_word[text_offsets] = False
    return np.diff(
        np.searchsorted(np.flatnonzero(in_word & ~previous_in_word[:-1]), text_offsets)
    )


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, byte_classes: bytes, fold_case: bool = True
    ) -> "Words":
        """Tokenise non-null texts with one of this module's byte class tables. ``fold_case`` lowercases ASCII only."""
        data, text_offsets = concat_bytes(texts)
        classes = np.frombuffer(data.translate(byte_classes), np.uint8)
        previous_classes = np.concatenate([np.zeros(1, np.uint8), classes])
        previous_classes[text_offsets] = 0
        in_word = classes != 0
        is_word_start = in_word & (classes != previous_classes[:-1])
        word_bytes = np.frombuffer(data.lower() if fold_case else data, np.uint8)[
            in_word
        ]
        values = split_bytes(word_bytes, np.flatnonzero(is_word_start[in_word]))
        return cls(values, np.searchsorted(np.flatnonzero(is_word_start), text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        encoded = self.values.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[encoded.indices.to_numpy()]

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``length`` words that lies within a single text."""
        hashes = hash_ngrams(self.hashes, length)
        starts = np.flatnonzero(self.owners[: len(hashes)] == self.owners[length - 1 :])
        return starts, hashes[starts]

    def ngram_buckets(
        self, max_length: int, num_buckets: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash bucket of every n-gram of 1 to ``max_length`` words."""
        starts, hashes = map(
            np.concatenate,
            zip(*(self.ngrams(length) for length in range(1, max_length + 1))),
        )
        return self.owners[starts], (
            (hashes >> 32) * np.uint64(num_buckets) >> 32
        ).astype(np.int64)

"""Tokenize a chunk of texts with two tokenizers and align the tokens whose byte spans overlap.

Side A is a byte-level BPE and side B is a SentencePiece model. Neither has a token that spans a word and the
following space, so each distinct word in a chunk is tokenized and aligned only once.
"""

import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from barframe.llm.batches import concat_bytes, split_bytes
from barframe.llm.tokens import Encoder

# A token id pair is packed into one integer: A's id in this many low bits, and B's id in the high bits.
ID_BITS = 32

_SENTENCEPIECE_SPACE = "▁"
# Bytes that a byte-level vocabulary maps to their own code point. The rest map to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# The delimiter before an id in serialized groups: within a side, at the start of a group, and before its B side.
_DELIMITERS = (",", ";", "|")


@dataclass(frozen=True)
class _TokenBatch:
    """One tokenizer's flattened output for a batch of words: token ids, end byte offsets and token counts per word."""

    ids: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


class Alignment:
    """Token links and alignment groups for a chunk's distinct words, plus the word indices of each text.

    ``pairs`` holds the packed token id pair for every link of every distinct word.
    """

    def __init__(
        self,
        a: _TokenBatch,
        b: _TokenBatch,
        words: np.ndarray,
        word_offsets: np.ndarray,
        prefixed_ids: pa.Array,
    ):
        self._a = a
        self._b = b
        self._words = words
        self._first_words = word_offsets
        self._marked_ids = prefixed_ids
        end_flags = np.zeros(a.ends.max(initial=0) + 1, np.uint8)
        end_flags[a.ends] = 1
        end_flags[b.ends] |= 2
        # Each byte span between consecutive token boundaries falls within one token per side, forming one link.
        link_ends = np.flatnonzero(end_flags)
        is_a_end = end_flags[link_ends] != 2
        is_b_end = end_flags[link_ends] != 1
        a_indices = np.cumsum(is_a_end) - is_a_end
        b_indices = np.cumsum(is_b_end) - is_b_end
        self.pairs = b.ids[b_indices] << ID_BITS | a.ids[a_indices]
        self._group_bounds = [
            np.append(0, indices[is_a_end & is_b_end] + 1)
            for indices in (a_indices, b_indices)
        ]
        self._first_links = np.searchsorted(a_indices, _counts_to_offsets(a.counts))

    def occurrences(self) -> np.ndarray:
        """Count the occurrences of each entry of ``pairs`` in the chunk's texts."""
        return np.repeat(
            np.bincount(self._words, minlength=len(self._a.counts)),
            np.diff(self._first_links),
        )

    def sizes(self) -> list[np.ndarray]:
        """Return per-text counts of A tokens, B tokens, groups and links."""
        group_counts = np.diff(
            np.searchsorted(self._group_bounds[0], _counts_to_offsets(self._a.counts))
        )
        return list(
            map(
                self._sum_over_words,
                (
                    self._a.counts,
                    self._b.counts,
                    group_counts,
                    np.diff(self._first_links),
                ),
            )
        )

    def sum_over_links(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each text's links, given one value per entry of ``pairs``."""
        return self._sum_over_words(_sum_segments(values, self._first_links))

    def groups(self) -> pa.Array:
        """Serialize each text's alignment groups as ``a1,a2|b1;a3|b2,b3``."""
        a_offsets, b_offsets = self._group_bounds
        a_positions = np.arange(len(self._a.ids)) + np.repeat(
            b_offsets[:-1], np.diff(a_offsets)
        )
        b_positions = np.arange(len(self._b.ids)) + np.repeat(
            a_offsets[1:], np.diff(b_offsets)
        )
        entries = np.empty(len(a_positions) + len(b_positions), np.int64)
        entries[a_positions], entries[b_positions] = self._a.ids * len(
            _DELIMITERS
        ), self._b.ids * len(_DELIMITERS)
        entries[a_positions[a_offsets[:-1]]] += _DELIMITERS.index(";")
        entries[b_positions[b_offsets[:-1]]] += _DELIMITERS.index("|")
        word_groups = _join_segments(
            self._marked_ids.take(entries),
            _counts_to_offsets(self._a.counts + self._b.counts),
        )
        text_groups = _join_segments(word_groups.take(self._words), self._first_words)
        return pc.ascii_ltrim(text_groups.view(pa.large_string()), ";").cast(
            pa.string()
        )

    def _sum_over_words(self, values: np.ndarray) -> np.ndarray:
        return _sum_segments(values[self._words], self._first_words)


class TokenAligner:
    """Aligns a byte-level BPE, loaded from JSON, with a SentencePiece model that prepends a space to each text.

    The same prefix space is added for side A. Special token strings are treated as plain text. A text yields no
    tokens if it is empty, or if either side's tokens do not round-trip to its original bytes.
    """

    def __init__(self, byte_level_json: str, sentencepiece_model: bytes):
        config = json.loads(byte_level_json) | {"added_tokens": []}
        self._encoder = Encoder(json.dumps(config))
        self._piece_model = sentencepiece_model
        piece_bytes = _decode_sentencepiece_vocab(
            SentencePieceProcessor(model_proto=sentencepiece_model)
        )
        vocabs = (_decode_byte_level_vocab(config["model"]["vocab"]), piece_bytes)
        self._spellings = [pa.array(vocab, pa.large_binary()) for vocab in vocabs]
        self.vocabulary_sizes = tuple(map(len, vocabs))
        self.aligns_by_word = self._encoder.encodes_by_word and not any(
            b" " in p.lstrip(b" ") for p in piece_bytes
        )

    def align(self, texts: pa.Array) -> Alignment:
        """Compute the token alignment of non-null texts."""
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        words, word_offsets = self._cut(prefixed_texts)
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary
        word_indices = dict_encoded.indices.to_numpy()
        sides = list(
            zip(self._encode(unique_words.view(pa.large_string())), self._spellings)
        )
        decoded = (
            _join_segments(token_bytes.take(ids.values), ids.offsets.to_numpy())
            for ids, token_bytes in sides
        )
        is_lossless = pc.and_(
            *(pc.equal(side, unique_words) for side in decoded)
        ).to_numpy(zero_copy_only=False)

        has_tokens = _sum_segments(~is_lossless[word_indices], word_offsets) == 0
        word_counts = np.diff(word_offsets)
        a, b = (
            _build_token_batch(ids, token_bytes, is_lossless)
            for ids, token_bytes in sides
        )
        valid_word_indices = word_indices[np.repeat(has_tokens, word_counts)]
        return Alignment(
            a,
            b,
            valid_word_indices,
            _counts_to_offsets(word_counts * has_tokens),
            self._marked_ids,
        )

    @cached_property
    def _pieces(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._piece_model)

    @cached_property
    def _marked_ids(self) -> pa.Array:
        ids = range(max(self.vocabulary_sizes))
        return pa.array(
            [f"{delimiter}{token_id}" for token_id in ids for delimiter in _DELIMITERS],
            pa.large_binary(),
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split each text before every space that follows a visible character, unless it is the text's last byte."""
        text_bytes, offsets = concat_bytes(texts)
        data = np.frombuffer(text_bytes, np.uint8)
        is_word_start = np.zeros(len(text_bytes) + 1, bool)
        if self.aligns_by_word:
            is_visible = (data > 0x20) & (data < 0x7F)
            # Two-byte UTF-8 characters at or above U+00C0 are never whitespace.
            is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
            is_word_start[1:-1] = is_visible[:-1] & (data[1:] == 0x20)
            is_word_start[offsets - 1] = False
        is_word_start[offsets] = True
        starts = np.flatnonzero(is_word_start[:-1])
        return split_bytes(data, starts), np.searchsorted(starts, offsets)

    def _encode(self, words: pa.Array) -> tuple[pa.LargeListArray, pa.LargeListArray]:
        """Return both tokenizers' token ids for space-prefixed words."""
        a_ids, a_offsets = self._encoder.encode(words)
        b_ids = self._pieces.encode(
            [word[1:] for word in words.to_pylist()], num_threads=1
        )
        return pa.LargeListArray.from_arrays(a_offsets, a_ids), pa.array(
            b_ids, pa.large_list(pa.int32())
        )


def _build_token_batch(
    ids: pa.LargeListArray, token_bytes: pa.Array, is_lossless: np.ndarray
) -> _TokenBatch:
    valid_ids = ids.filter(is_lossless).flatten().to_numpy().astype(np.int64)
    ends = np.cumsum(pc.binary_length(token_bytes).to_numpy()[valid_ids])
    return _TokenBatch(valid_ids, ends, ids.value_lengths().to_numpy() * is_lossless)


def _decode_byte_level_vocab(vocabulary: dict[str, int]) -> list[bytes]:
    """Return each token's bytes, indexed by token id."""
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256))
    token_bytes = {
        token_id: token.translate(byte_decoder).encode("latin-1", "replace")
        for token, token_id in vocabulary.items()
    }
    return [token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 1)]


def _decode_sentencepiece_vocab(model: SentencePieceProcessor) -> list[bytes]:
    """Return each token's bytes, indexed by token id. Byte-fallback pieces have the form ``<0x0A>``."""
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return [
        (
            bytes.fromhex(piece[3:-1])
            if model.is_byte(token_id)
            else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
        )
        for token_id, piece in enumerate(pieces)
    ]


def _counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def _sum_segments(values: np.ndarray, segment_offsets: np.ndarray) -> np.ndarray:
    return np.diff(_counts_to_offsets(values)[segment_offsets])


def _join_segments(parts: pa.Array, segment_offsets: np.ndarray) -> pa.Array:
    """Concatenate the parts between consecutive offsets into one byte string per segment."""
    data, byte_offsets = concat_bytes(parts)
    return split_bytes(
        np.frombuffer(data, np.uint8), byte_offsets[segment_offsets[:-1]]
    )

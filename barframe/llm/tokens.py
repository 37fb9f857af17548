"""Tokenize documents and split them into pieces that fit in a training sequence."""

import json
import os
import string
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barframe.llm.batches import chunk_slices, expand_ranges, concat_bytes, split_bytes
from barframe.llm.frames import coalesce_text

# Token ids are stored as bytes, in the layout that training code memory-maps.
TOKEN_TYPE = np.dtype("<u4")

_PIECE_FIELDS = "doc_id long, piece int, start long, length long, token_ids binary"
_CHUNK_BYTES = 3 << 20
_REMEMBERED_BYTES = 64 << 20
_WORDS_PER_CALL = 128

# The characters at which a new word may begin.
_SEPARATORS = string.whitespace + ".,"
_IS_SEPARATOR = bytes(chr(byte) in _SEPARATORS for byte in range(256))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """A tokenizer loaded from JSON and applied without special tokens, truncation or padding.

    A byte-level BPE never merges across word boundaries, so its input is split into words and each worker
    encodes a distinct word only once. This produces the same token ids several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._known = pa.schema(
            {"word": pa.large_binary(), "ids": pa.large_binary()}
        ).empty_table()
        self.encodes_by_word = _is_plain_byte_level(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of non-null texts, and each text's start offset plus the final end offset."""
        if self.encodes_by_word:
            words, word_offsets = _split_at_word_boundaries(texts)
            dict_encoded = words.dictionary_encode()
            encoded = self._encode_words(dict_encoded.dictionary).take(
                dict_encoded.indices
            )
        else:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            encoded = pa.array(
                [np.array(enc.ids, TOKEN_TYPE).tobytes() for enc in encodings],
                pa.large_binary(),
            )
            word_offsets = np.arange(len(texts) + 1)
        data, byte_offsets = concat_bytes(encoded)
        return (
            np.frombuffer(data, TOKEN_TYPE),
            byte_offsets[word_offsets] // TOKEN_TYPE.itemsize,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode distinct words. The cache holds the first words seen, which include the most frequent ones."""
        indices = pc.index_in(self._known["word"], words)
        cached_indices = indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(indices.is_valid())
        new_indices = np.delete(np.arange(len(words)), cached_indices)
        new_words = words.take(new_indices)
        new_ids = self._tokenize(new_words)
        if len(new_words) and self._known.nbytes < _REMEMBERED_BYTES:
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": new_words, "ids": new_ids})]
            )
        source_indices = np.empty(len(words), np.int64)
        source_indices[np.append(cached_indices, new_indices)] = np.arange(len(words))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(source_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids.

        Words whose boundaries survive concatenation share a tokenizer call, then are split by token byte lengths.
        """
        data, offsets = concat_bytes(words)
        starts = offsets[:-1]
        is_segment_start = ~_find_word_boundaries(data)[starts]
        is_segment_start[::_WORDS_PER_CALL] = True
        segments = (
            data[start:end].decode()
            for start, end in pairwise([*starts[is_segment_start].tolist(), len(data)])
        )
        encodings = (
            self._tokenizer.encode_batch_fast([segment], add_special_tokens=False)[0]
            for segment in segments
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_TYPE
        )
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), starts, "right"
        )
        return split_bytes(ids.view(np.uint8), token_offsets * TOKEN_TYPE.itemsize)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize documents into one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids``.

    ``end_id`` is appended to every document, so null or empty text yields one token. Only documents longer than
    ``max_tokens`` are split: the first piece holds the remainder and all later pieces are full length.
    ``start`` is the piece's token offset in the document. Duplicate rows are processed independently, and other
    columns are dropped. The tokenizer file is read on the driver and broadcast to the executors.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], _CHUNK_BYTES):
                ids, offsets = encoder.value.encode(batch["text"][chunk])
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                yield _pieces(
                    batch["doc_id"][chunk],
                    terminated_ids,
                    offsets + np.arange(len(offsets)),
                    max_tokens,
                )
        # The Python worker is reused across tasks, and Arrow would otherwise retain its unused buffers.
        pa.default_memory_pool().release_unused()

    return docs.select(
        F.col("doc_id").cast("long"), coalesce_text().alias("text")
    ).mapInArrow(tokenize, _PIECE_FIELDS)


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // max_tokens)
    doc_indices, piece_indices = expand_ranges(
        np.zeros_like(piece_counts), piece_counts
    )
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_tokens
    )
    starts = np.maximum(ends - max_tokens, 0)
    token_ids = split_bytes(
        ids.view(np.uint8), (offsets[doc_indices] + starts) * TOKEN_TYPE.itemsize
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        starts,
        ends - starts,
        token_ids.cast(pa.binary()),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "token_ids"])


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries, returning the words and each text's offset into them."""
    data, offsets = concat_bytes(texts)
    is_word_start = _find_word_boundaries(data)
    is_word_start[offsets] = True
    starts = np.flatnonzero(is_word_start[:-1])
    return split_bytes(np.frombuffer(data, np.uint8), starts), np.searchsorted(
        starts, offsets
    )


def _find_word_boundaries(text: bytes) -> np.ndarray:
    """Return a mask of the byte offsets guaranteed to start a new token, regardless of the wider context.

    These are whitespace after a visible character, and a period or comma after a lowercase ASCII letter.
    """
    data = np.frombuffer(text, np.uint8)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_visible = (data > 0x20) & (data < 0x7F)
    # Two-byte UTF-8 characters at or above U+00C0 are never whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_separator = np.frombuffer(text.translate(_IS_SEPARATOR), bool)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_separator[1:] & (
        is_letter[:-1] | is_visible[:-1] & ~is_visible[1:]
    )
    return is_boundary


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer is a lossless byte-level BPE that never crosses a word boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    plain_added_tokens = all(
        token["content"].isascii()
        and not (
            set(token["content"]) & set(_SEPARATORS)
            or token["lstrip"]
            or token["rstrip"]
        )
        for token in config.get("added_tokens", [])
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not (
            model.get("dropout")
            or model.get("continuing_subword_prefix")
            or model.get("end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and plain_added_tokens
    )

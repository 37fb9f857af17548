"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are broadcast as a hash set. Every window of every document is looked up in
it, and each hit is verified word by word, so hash collisions cause no false positives. The corpus is not shuffled.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barframe.llm.batches import expand_ranges, group_into_lists, compute_text_struct
from barframe.llm.frames import coalesce_text, unique_column_name, with_struct_fields
from barframe.llm.membership import join_listed
from barframe.llm.words import ALPHANUMERIC_TABLE, Words
from barframe.operators.keyed import balanced_join
from barframe.scratch import materialize

WINDOW_WORDS = 10

# Maximum bytes of benchmark text to index and broadcast at once. The index is about eight times this size.
BLOCK_BYTES = 32 << 20

_HIT_COLUMNS = ("hit_words", "item_ids")
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Scan the documents for benchmark overlap, adding ``n_words``, ``hit_words`` and ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text``. Its windows are all n-grams of ``window_words`` words; a shorter
    item is one window, and an item without words has none. ``hit_words`` lists the zero-based positions of the
    words covered by any matching window. ``item_ids`` lists the distinct ids of the matching items, sorted as
    strings; an item with a null id contributes to ``hit_words`` but is not listed.

    Null or empty texts have no words or hits, and an empty benchmark produces no hits. Texts are never
    truncated. Each input row produces one output row, including duplicates and rows with a null id; empty input
    returns no rows. Existing columns with the three output names are replaced; all others pass through.

    A benchmark larger than ``block_bytes`` is split into blocks, each of which costs one scan of the corpus.
    Only documents that match a block after the first are then shuffled, to merge their hits.
    """
    blocks = _split_into_blocks(
        benchmark.select(
            F.col("item_id").cast("string"), coalesce_text().alias("text")
        ),
        block_bytes,
    )
    first_block_scan = _scan_text(_broadcast_index(next(blocks), window_words))
    extra_hits = [_materialize_hits(docs, block, window_words) for block in blocks]
    if not extra_hits:
        return with_struct_fields(docs, first_block_scan)
    extra_hits_col = unique_column_name(docs, "further")
    scanned = with_struct_fields(
        _join_hits(docs, reduce(DataFrame.union, extra_hits), extra_hits_col),
        first_block_scan,
    )
    merged_cols = {
        name: F.sort_array(
            F.array_union(name, F.coalesce(F.col(extra_hits_col)[name], name))
        )
        for name in _HIT_COLUMNS
    }
    return scanned.withColumns(merged_cols).drop(extra_hits_col)


def drop_contaminated(scanned: DataFrame, max_hit_fraction: float = 0.0) -> DataFrame:
    """Drop scanned documents whose fraction of hit words exceeds ``max_hit_fraction``. Texts without words are kept."""
    return scanned.filter(F.size("hit_words") <= max_hit_fraction * F.col("n_words"))


def replace_contaminated_spans(scanned: DataFrame, replacement: str = "") -> DataFrame:
    """Replace each span of hit words in the scanned documents' ``text``. Other text and nulls are preserved."""

    @F.arrow_udf("string")
    def replace_spans(texts: pa.Array, hit_words: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), hit_words.to_pylist())
        return pa.array(
            [
                text and _replace_word_spans(text, hits, replacement)
                for text, hits in pairs
            ],
            pa.string(),
        )

    contaminated_text = F.when(F.size("hit_words") > 0, F.col("text"))
    return scanned.withColumn(
        "text", F.coalesce(replace_spans(contaminated_text, "hit_words"), "text")
    )


@dataclass(frozen=True)
class WindowSet:
    """The distinct benchmark windows of one length, sorted by hash."""

    length: int
    words: pa.Array
    hashes: np.ndarray
    firsts: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(cls, items: Words, length: int, window_words: int) -> "WindowSet":
        """Build the set from the items whose windows have ``length`` words."""
        starts, hashes = items.ngrams(length)
        selected = np.flatnonzero(
            np.minimum(items.counts, window_words)[items.owners[starts]] == length
        )
        selected = selected[np.argsort(hashes[selected])]
        starts = starts[selected]
        hashes = hashes[selected]
        is_duplicate = _windows_equal(
            items.values, starts[1:], items.values, starts[:-1], length
        )
        distinct = np.flatnonzero(np.append(True, ~is_duplicate))
        occupied = np.zeros(8 << len(distinct).bit_length(), bool)
        occupied[hashes & np.uint64(len(occupied) - 1)] = True
        offsets = np.append(distinct, len(starts))
        return cls(
            length,
            items.values,
            hashes[distinct],
            starts[distinct],
            offsets,
            items.owners[starts],
            occupied,
        )

    def occurrences(self, texts: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the window index of every verified match in the texts."""
        starts, hashes = texts.ngrams(self.length)
        is_candidate = self.occupied[hashes & np.uint64(len(self.occupied) - 1)]
        starts = starts[is_candidate]
        hashes = hashes[is_candidate]
        hash_matches, window_indices = expand_ranges(
            self.hashes.searchsorted(hashes), self.hashes.searchsorted(hashes, "right")
        )
        is_match = _windows_equal(
            texts.values,
            starts[hash_matches],
            self.words,
            self.firsts[window_indices],
            self.length,
        )
        return starts[hash_matches][is_match], window_indices[is_match]

    def items_of(
        self, text_indices: np.ndarray, window_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each distinct (text, window) pair into one (text, item) pair per item containing the window."""
        text_indices, window_indices = np.divmod(
            np.unique(text_indices * len(self.hashes) + window_indices),
            len(self.hashes),
        )
        pair_indices, item_positions = expand_ranges(
            self.item_offsets[window_indices], self.item_offsets[window_indices + 1]
        )
        return text_indices[pair_indices], self.items[item_positions]


class BenchmarkIndex:
    """An index of all windows in a block of benchmark items."""

    def __init__(self, items: pa.Table, window_words: int):
        words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC_TABLE)
        lengths = np.unique(np.minimum(words.counts, window_words))
        self.window_sets = [
            WindowSet.of(words, int(length), window_words)
            for length in lengths
            if length
        ]
        self.item_ids = items["item_id"].unique().drop_null().sort()
        self.id_ranks = (
            pc.index_in(items["item_id"], self.item_ids).fill_null(-1).to_numpy()
        )

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
        """Return each text's word count, hit word positions and matching item ids."""
        words = Words.of(texts, ALPHANUMERIC_TABLE)
        is_hit = np.zeros(len(words.values), bool)
        id_count = max(len(self.item_ids), 1)
        text_item_keys = np.zeros(0, np.int64)
        for window_set in self.window_sets:
            starts, window_indices = window_set.occurrences(words)
            for offset in range(window_set.length):
                is_hit[starts + offset] = True
            text_indices, item_indices = window_set.items_of(
                words.owners[starts], window_indices
            )
            ranks = self.id_ranks[item_indices]
            text_item_keys = np.union1d(
                text_item_keys, (text_indices * id_count + ranks)[ranks >= 0]
            )
        hits = np.flatnonzero(is_hit)
        positions = (hits - words.offsets[words.owners[hits]]).astype(np.int32)
        return (
            words.counts,
            group_into_lists(words.owners[hits], positions, len(texts)),
            group_into_lists(
                text_item_keys // id_count,
                self.item_ids.take(text_item_keys % id_count),
                len(texts),
            ),
        )


def _windows_equal(
    left: pa.Array,
    left_starts: np.ndarray,
    right: pa.Array,
    right_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    is_match = np.ones(len(left_starts), bool)
    for offset in range(length):
        words_equal = pc.equal(
            left.take(left_starts[is_match] + offset),
            right.take(right_starts[is_match] + offset),
        )
        is_match[is_match] = words_equal.to_numpy(zero_copy_only=False)
    return is_match


def _split_into_blocks(
    items: DataFrame, block_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively bisect the items by hash until each block fits in ``block_bytes`` or holds a single item."""
    distinct_items = items.distinct()
    n_items, total_bytes = distinct_items.agg(
        F.count("*"), F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()
    if n_items <= 1 or total_bytes <= block_bytes:
        yield distinct_items
        return
    in_first_half = F.xxhash64(F.lit(depth), F.isnull("item_id"), "item_id", "text") < 0
    yield from _split_into_blocks(items.filter(in_first_half), block_bytes, depth + 1)
    yield from _split_into_blocks(items.filter(~in_first_half), block_bytes, depth + 1)


def _broadcast_index(items: DataFrame, window_words: int) -> Broadcast:
    return items.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(items.toArrow(), window_words)
    )


def _scan_text(index: Broadcast) -> Column:
    schema = "n_words long, hit_words array<int>, item_ids array<string>"
    return compute_text_struct(lambda texts: index.value.scan(texts), schema)


def _text_digest() -> Column:
    return F.unhex(F.sha2(coalesce_text(), 256))


def _materialize_hits(
    docs: DataFrame, items: DataFrame, window_words: int
) -> DataFrame:
    """Materialize the hits for one block so that the executors can release its broadcast index."""
    index = _broadcast_index(items, window_words)
    scanned = with_struct_fields(docs.select("text"), _scan_text(index)).filter(
        F.size("hit_words") > 0
    )
    hits = materialize(scanned.select(_text_digest().alias("digest"), *_HIT_COLUMNS))
    index.destroy()
    return hits


def _join_hits(docs: DataFrame, hits: DataFrame, output_col: str) -> DataFrame:
    """Add a struct of all hits for each document's text. Unmatched documents get null and are not shuffled."""
    join_key = unique_column_name(docs, "digest")
    hit_struct = F.struct(
        *(F.flatten(F.collect_set(field)).alias(field) for field in _HIT_COLUMNS)
    )
    hits_by_digest = materialize(
        hits.groupBy(F.col("digest").alias(join_key)).agg(hit_struct.alias(output_col))
    )
    keyed = docs.withColumn(join_key, _text_digest())
    matched, unmatched = (
        join_listed(keyed, hits_by_digest.select(join_key), join_key, how)
        for how in ("left_semi", "left_anti")
    )
    joined = balanced_join(materialize(matched), hits_by_digest, [join_key], "inner")
    return joined.unionByName(unmatched, allowMissingColumns=True).drop(join_key)


def _replace_word_spans(text: str, positions: list[int], replacement: str) -> str:
    hit_positions = set(positions)
    clean_segments, segment_start = [], 0
    for position, word in enumerate(_WORD_PATTERN.finditer(text)):
        if position in hit_positions:
            if position - 1 not in hit_positions:
                clean_segments.append(text[segment_start : word.start()])
            segment_start = word.end()
    return replacement.join([*clean_segments, text[segment_start:]])

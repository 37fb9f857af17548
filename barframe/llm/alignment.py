"""Align two tokenizers over a corpus, for transferring embeddings or logits between them.

Tokens from A and B are *linked* if their byte spans overlap, and a *group* ends at each shared token boundary.

1. The first pass aligns every text, and each task counts its linked id pairs.
2. A minimal perfect hash is built over the distinct pairs, sharded by B's id. The partial counts are converted
   to dense vectors indexed by that hash and summed by tree aggregation.
3. The second pass aligns every text again and looks up its links in the aggregated vectors.

Texts and links are never shuffled. The number of pairs is bounded by the vocabulary sizes, not the corpus size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, StructType

from barframe.llm.batches import chunk_slices, group_into_lists
from barframe.llm.frames import join_lookup, coalesce_text
from barframe.llm.perfect_hash import find_pilots, lookup_slots
from barframe.llm.token_links import ID_BITS, TokenAligner, Alignment
from barframe.scratch import materialize, workspace

# Maximum number of pairs (21 bytes each) broadcast per pass. No shard can exceed this, regardless of the corpus.
MAX_BROADCAST_PAIRS = 1 << 23

# Number of vectors merged at each node of the aggregation tree.
FAN_IN = 16

_CHUNK_BYTES = 3 << 20
_MAX_PAIRS_PER_TASK = 2_000_000
_RESULT_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


@dataclass(frozen=True)
class LinkCounts:
    """Corpus-wide link counts for each token id pair.

    ``shards`` has one row per non-empty ``shard``, with the ``pilots`` of its perfect hash and its ``pairs``
    and ``counts`` in slot order.
    """

    aligner: Broadcast
    shards: DataFrame
    shard_count: int

    def pairs(self) -> DataFrame:
        """Return each linked ``a_id`` and ``b_id`` with its ``count``. ``is_best`` flags the top count per B id."""
        pair_counts = self.shards.select(
            F.inline(F.arrays_zip("pairs", "counts"))
        ).select(
            F.col("pairs").bitwiseAND((1 << ID_BITS) - 1).alias("a_id"),
            F.shiftright("pairs", ID_BITS).alias("b_id"),
            F.col("counts").alias("count"),
        )
        return pair_counts.withColumn(
            "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
        )


def count_links(
    docs: DataFrame, bpe_path: str, sentencepiece_path: str, fan_in: int = FAN_IN
) -> LinkCounts:
    """Count the links between a byte-level BPE (A) and a SentencePiece model (B) over each row's full ``text``.

    Duplicate rows are counted separately. Null or empty texts, texts that either tokenizer cannot represent, and
    empty input contribute no counts. Both tokenizer files are read on the driver and broadcast to the executors.
    """
    if fan_in < 2:
        raise ValueError("a tree needs a fan-in of at least 2")
    aligner = TokenAligner(
        Path(bpe_path).read_text(encoding="utf-8"),
        Path(sentencepiece_path).read_bytes(),
    )
    vocab_size_a, vocab_size_b = aligner.vocabulary_sizes
    shard_count = math.ceil(vocab_size_b / max(MAX_BROADCAST_PAIRS // vocab_size_a, 1))
    broadcast_aligner = docs.sparkSession.sparkContext.broadcast(aligner)
    with workspace(docs.sparkSession) as checkpoint:
        task_counts = docs.select(coalesce_text().alias("text")).mapInArrow(
            partial(_count_pairs, broadcast_aligner, shard_count),
            "shard long, pairs array<long>, counts array<long>",
        )
        partial_counts = checkpoint(
            task_counts.withColumn("branch", F.spark_partition_id())
        )
        hashes = checkpoint(_build_perfect_hashes(partial_counts))
        totals = _tree_sum(partial_counts, hashes, fan_in)
        return LinkCounts(
            broadcast_aligner, materialize(hashes.join(totals, "shard")), shard_count
        )


def align_documents(
    docs: DataFrame, counts: LinkCounts, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Return each row's ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` and link statistics.

    ``count_sum`` is the sum of the links' corpus counts, and ``n_best`` is the number of links with the highest
    count for their B id, including ties. Unseen pairs have a count of 0. ``groups`` serializes the ids
    as ``a1,a2|b1;a3|b2,b3``.

    Null or empty texts, and texts that either tokenizer cannot represent, yield zeros and no groups. Texts are never
    truncated, duplicate rows and null ids are preserved, other columns are dropped, and empty input yields no rows.
    The texts are scanned once per ``max_broadcast_pairs`` counted pairs.
    """
    texts = docs.select(F.col("doc_id").cast("long"), coalesce_text().alias("text"))
    first_block, *remaining_blocks = _plan_shard_blocks(counts, max_broadcast_pairs)
    if not remaining_blocks:
        return _align_with_block_counts(texts, counts, first_block)
    hashed_texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    sum_columns = ("n_best", "count_sum")
    partial_sums = (
        materialize(
            _align_with_block_counts(hashed_texts, counts, block)
            .select("digest", *sum_columns)
            .distinct()
        )
        for block in remaining_blocks
    )
    totals = F.struct(*(F.sum(name).alias(name) for name in sum_columns)).alias("rest")
    remaining_totals = materialize(
        reduce(DataFrame.union, partial_sums).groupBy("digest").agg(totals)
    )
    joined = join_lookup(
        materialize(_align_with_block_counts(hashed_texts, counts, first_block)),
        remaining_totals,
        "digest",
        "inner",
    )
    return joined.withColumns(
        {name: F.col(name) + F.col("rest")[name] for name in sum_columns}
    ).drop("digest", "rest")


def _build_perfect_hashes(partial_counts: DataFrame) -> DataFrame:
    distinct_pairs = partial_counts.select(
        "shard", F.explode("pairs").alias("pair")
    ).distinct()
    shards = distinct_pairs.groupBy("shard").agg(
        F.sort_array(F.collect_list("pair")).alias("pairs")
    )
    shards_with_pilots = shards.withColumn(
        "pilots", _apply_array_udf(find_pilots, pa.int32(), "pairs")
    )
    return shards_with_pilots.withColumn(
        "pairs", _apply_array_udf(_sort_by_slot, pa.int64(), "pairs", "pilots")
    )


def _tree_sum(partial_counts: DataFrame, hashes: DataFrame, fan_in: int) -> DataFrame:
    """Tree-aggregate each shard's ``counts``. Leaves merge partial counts into dense vectors; parents sum them."""
    parent = F.floor(F.col("branch") / fan_in).alias("branch")
    max_branch = (partial_counts.agg(F.max("branch")).first()[0] or 0) // fan_in
    leaves = partial_counts.groupBy("shard", parent).agg(
        F.collect_list(F.struct("pairs", "counts")).alias("tasks")
    )
    replicated_hashes = hashes.withColumn(
        "branch", F.explode(F.sequence(F.lit(0), F.lit(max_branch).cast("long")))
    )
    dense_counts = _apply_array_udf(
        _dense_counts,
        pa.int64(),
        "pairs",
        "pilots",
        F.flatten("tasks.pairs"),
        F.flatten("tasks.counts"),
    )
    vectors = leaves.join(replicated_hashes.hint("merge"), ["shard", "branch"]).select(
        "shard", "branch", dense_counts.alias("counts")
    )
    while max_branch:
        nodes = vectors.groupBy("shard", parent).agg(
            F.collect_list("counts").alias("vectors")
        )
        vectors = nodes.select(
            "shard",
            "branch",
            _apply_array_udf(sum, pa.int64(), "vectors").alias("counts"),
        )
        max_branch //= fan_in
    return vectors.drop("branch")


def _apply_array_udf(
    func: Callable[..., np.ndarray], element_type: pa.DataType, *arrays: Column | str
) -> Column:
    """Apply ``func`` to each row's ``array<long>`` values, passed as NumPy vectors, and return an array column."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_numpy(zero_copy_only=False) for column in columns))
        return pa.array([func(*row) for row in rows], pa.list_(element_type))

    return F.arrow_udf(process_batch, ArrayType(from_arrow_type(element_type)))(*arrays)


def _sort_by_slot(pairs: np.ndarray, pilots: np.ndarray) -> np.ndarray:
    return pairs[np.argsort(lookup_slots(pairs, pilots, 0, len(pilots)))]


def _dense_counts(
    pairs_by_slot: np.ndarray, pilots: np.ndarray, pairs: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    slots = lookup_slots(pairs, pilots, 0, len(pilots))
    if not np.array_equal(pairs_by_slot[slots], pairs):
        raise RuntimeError("a counted pair is missing from the perfect hash")
    return _sum_by_index(slots, counts, len(pairs_by_slot))


def _sum_by_index(indices: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    totals = np.zeros(size, np.int64)
    np.add.at(totals, indices, counts)
    return totals


def _align_chunks(
    aligner: TokenAligner, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
    for batch in batches:
        for chunk_slice in chunk_slices(batch["text"], _CHUNK_BYTES):
            yield batch[chunk_slice].drop_columns("text"), aligner.align(
                batch["text"][chunk_slice]
            )
    # The Python worker is reused across tasks, so release the buffers that Arrow would otherwise retain.
    pa.default_memory_pool().release_unused()


def _count_pairs(
    aligner: Broadcast, shard_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pairs = counts = empty = np.zeros(0, np.int64)
    for _, alignment in _align_chunks(aligner.value, batches):
        pairs, indices = np.unique(
            np.append(pairs, alignment.pairs), return_inverse=True
        )
        counts = _sum_by_index(
            indices, np.append(counts, alignment.occurrences()), len(pairs)
        )
        if len(pairs) > _MAX_PAIRS_PER_TASK:
            yield _group_by_shard(pairs, counts, shard_count)
            pairs = counts = empty
    yield _group_by_shard(pairs, counts, shard_count)


def _group_by_shard(
    pairs: np.ndarray, counts: np.ndarray, shard_count: int
) -> pa.RecordBatch:
    pairs, counts = pairs[counts > 0], counts[counts > 0]
    shards, shard_indices = np.unique(
        (pairs >> ID_BITS) % shard_count, return_inverse=True
    )
    order = np.argsort(shard_indices, kind="stable")
    list_arrays = (
        group_into_lists(shard_indices[order], values[order], len(shards))
        for values in (pairs, counts)
    )
    return pa.record_batch([shards, *list_arrays], ["shard", "pairs", "counts"])


def _plan_shard_blocks(counts: LinkCounts, max_pairs: int) -> list[list[int]]:
    """Pack shards into one or more blocks of at most ``max_pairs`` pairs. An oversized shard gets its own block."""
    blocks, remaining_capacity = [[]], max_pairs
    for shard, size in sorted(
        counts.shards.select("shard", F.size("pilots")).collect()
    ):
        if size > remaining_capacity and blocks[-1]:
            blocks.append([])
            remaining_capacity = max_pairs
        blocks[-1].append(shard)
        remaining_capacity -= size
    return blocks


class _CountTable:
    """Lookup table of concatenated shards. Pairs from all other shards map to an empty sentinel slot at the end."""

    def __init__(self, shards: pa.Table, shard_count: int):
        self._pilots, self._pairs, self._counts = (
            np.append(pc.list_flatten(shards[name]).to_numpy(), np.int8(0))
            for name in ("pilots", "pairs", "counts")
        )
        shard_ids = shards["shard"].to_numpy()
        sizes = pc.list_value_length(shards["pilots"]).to_numpy()
        self._starts = np.full(shard_count, sizes.sum())
        self._sizes = np.ones(shard_count, np.int64)
        self._starts[shard_ids], self._sizes[shard_ids] = (
            np.cumsum(sizes) - sizes,
            sizes,
        )
        b_ids = self._pairs >> ID_BITS
        max_counts = np.zeros(b_ids.max() + 1, np.int64)
        np.maximum.at(max_counts, b_ids, self._counts)
        self._is_best = self._counts == max_counts[b_ids]

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each pair has the highest count for its B id, along with its count."""
        shards = (pairs >> ID_BITS) % len(self._sizes)
        slots = lookup_slots(
            pairs, self._pilots, self._starts[shards], self._sizes[shards]
        )
        counts = np.where(self._pairs[slots] == pairs, self._counts[slots], 0)
        return self._is_best[slots] & (counts > 0), counts


def _align_with_block_counts(
    texts: DataFrame, counts: LinkCounts, block: list[int]
) -> DataFrame:
    """Replace ``text`` with the alignment result columns, using the counts from one block of shards."""
    shards = counts.shards.where(F.col("shard").isin(block)).toArrow()
    aligner = counts.aligner
    count_table = texts.sparkSession.sparkContext.broadcast(
        _CountTable(shards, counts.shard_count)
    )
    schema = StructType(
        [*texts.drop("text").schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, alignment in _align_chunks(aligner.value, batches):
            sums = map(
                alignment.sum_over_links, count_table.value.look_up(alignment.pairs)
            )
            yield pa.record_batch(
                [*chunk.columns, *alignment.sizes(), *sums, alignment.groups()],
                schema.names,
            )

    return texts.mapInArrow(align_batches, schema)

"""Near-duplicate detection by b-bit MinHash.

1. Sketch every text. Link texts with identical shingle sets immediately and keep one representative.
2. Assign texts that match in a band to the same LSH bucket. Group each text with its pivot, the most frequent
   minimum id across its buckets. This resolves a near-duplicate cluster of any size in linear time.
3. Prune large buckets, which templated pages can fill without being near-duplicates. An exact prefix filter on
   each text's rarest shingles, those unique to its component, removes pairs that cannot reach the threshold.
4. In buckets that still span several components, screen all cross-component pairs, one block pair at a time.

Pairs within a group are screened by popcounts on their signatures, and the remaining candidates are verified on
their full shingle sets in the same task. Each task emits only a spanning forest of the edges. Bucket size is not
capped; large buckets are split across tasks.
"""

from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barframe.functions.text import named
from barframe.llm.batches import compute_text_struct
from barframe.llm.components import connected_components
from barframe.llm.frames import join_lookup, unique_column_name, with_struct_fields
from barframe.llm.membership import join_listed
from barframe.llm.minhash import SKETCH_SCHEMA, MinHash
from barframe.operators.keyed import first_per_key
from barframe.scratch import materialize, workspace

# Target number of shingles per block. Screening is quadratic in the number of texts, however short they are,
# so each text has a weight of at least ``_MIN_DOC_WEIGHT``.
BLOCK_WEIGHT = 200_000
_MIN_DOC_WEIGHT = 600

# Buckets with more components than this are prefix-filtered. The filter does not affect the result.
_LARGE_BUCKET_THRESHOLD = 16

# The prefix filter compares shingle sets in chunks of about this many shingles.
_CHUNK_SHINGLES = 500_000

# Number of salts for the bucket join, one for each bit of a long.
_NUM_SALTS = 64


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the lowest connected id) and ``kept`` for each row.

    Null texts and texts with no words match nothing. Rows that share an id are treated as one document,
    which can match on any of its texts. Rows with a null id are not compared: they have no component and are kept.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with workspace(docs.sparkSession) as checkpoint:
        sketches = checkpoint(_with_sketches(texts, minhash).drop("text", "signature"))
        valid_sketches = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        roots = _find_component_roots(
            texts, valid_sketches, minhash, block_weight, checkpoint
        )
        components = _with_components(sketches.select("doc_id", "n_shingles"), roots)
        return materialize(
            components.withColumn(
                "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as ``kept``, with all their columns.

    Rows that share an id are deduplicated to the one whose text sorts first. All rows with a null id are kept.
    """
    join_key = unique_column_name(docs, "id")
    components = find_near_duplicates(docs, minhash).dropna(subset="doc_id")
    id_counts = components.groupBy(F.col("doc_id").alias(join_key), "kept").count()
    duplicates = materialize(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    keyed_docs = docs.withColumn(join_key, F.col("doc_id").cast("long"))
    deduped = join_listed(
        keyed_docs, duplicates.select(join_key), join_key, "left_anti"
    )
    repeated_ids = duplicates.filter("kept").select(join_key)
    if not repeated_ids.isEmpty():
        repeated_rows = join_listed(keyed_docs, repeated_ids, join_key, "left_semi")
        deduped = deduped.unionByName(
            first_per_key(
                repeated_rows, [join_key], F.struct(F.col("text").cast("string"))
            )
        )
    return deduped.select(*map(named, docs.columns))


def _find_component_roots(
    texts: DataFrame,
    sketches: DataFrame,
    minhash: MinHash,
    block_weight: int,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Map each linked document to the lowest id in its connected component."""
    exact_edges = _filter_shared_buckets(
        sketches.select("doc_id", F.col("digest").alias("bucket"))
    ).select("doc_id", "lowest")
    deduped = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
    )
    members = checkpoint(
        _filter_shared_buckets(
            deduped.select("doc_id", F.explode("buckets").alias("bucket"))
        )
    )
    pivots = checkpoint(
        members.groupBy("doc_id").agg(
            F.mode("lowest", deterministic=True).alias("pivot")
        )
    )
    candidate_texts = join_listed(texts, pivots, "doc_id", "inner").distinct()
    candidates = checkpoint(
        _with_sketches(candidate_texts, minhash).drop("digest", "buckets")
    )

    pivot_edges = _find_verified_edges(
        _build_pivot_groups(candidates, block_weight), candidates, minhash
    )
    roots = connected_components(checkpoint(pivot_edges.union(exact_edges)), checkpoint)

    components = _with_components(candidates.select("doc_id", "n_shingles"), roots)
    labelled_members = checkpoint(
        join_lookup(members.drop("lowest"), checkpoint(components), "doc_id", "inner")
    )
    block_pairs = _build_block_pairs(
        _prune_large_buckets(labelled_members, candidates, minhash, checkpoint),
        block_weight,
        checkpoint,
        side="side",
    )
    groups = _screen_candidate_groups(block_pairs, candidates, minhash)
    remaining_edges = checkpoint(_find_verified_edges(groups, candidates, minhash))
    return (
        roots
        if remaining_edges.isEmpty()
        else connected_components(remaining_edges.union(roots), checkpoint)
    )


def _with_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    return with_struct_fields(texts, compute_text_struct(minhash.sketch, SKETCH_SCHEMA))


def _with_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = join_lookup(rows, roots.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _doc_weight() -> Column:
    return F.greatest("n_shingles", F.lit(_MIN_DOC_WEIGHT))


def _hash_partition_id(num_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_partitions)


def _block_count(weight: Column, rows: Column, block_weight: int) -> Column:
    return F.least(F.ceil(weight / block_weight), rows)


def _filter_shared_buckets(rows: DataFrame) -> DataFrame:
    """Keep rows whose ``bucket`` contains multiple ids, adding the bucket's minimum id as ``lowest``."""
    salted = rows.withColumn("salt", _hash_partition_id(F.lit(_NUM_SALTS)).cast("int"))
    buckets = salted.groupBy("bucket").agg(
        F.min("doc_id").alias("lowest"),
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        F.bit_or(F.expr("shiftleft(1L, salt)")).alias("used_salts"),
    )
    salts = F.filter(
        F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)),
        lambda salt: F.getbit("used_salts", salt) == 1,
    )
    shared_buckets = buckets.filter("is_shared").select(
        "bucket", "lowest", F.explode(salts).alias("salt")
    )
    return salted.join(shared_buckets, ["bucket", "salt"]).drop("salt")


def _build_pivot_groups(candidates: DataFrame, block_weight: int) -> DataFrame:
    """Hash-partition each pivot's documents into blocks, replicating the pivot to every block."""
    non_pivots = candidates.filter(F.col("doc_id") != F.col("pivot")).select(
        "doc_id", "pivot", "n_shingles"
    )
    num_blocks = _block_count(F.sum(_doc_weight()), F.count("*"), block_weight).alias(
        "blocks"
    )
    with_block_counts = join_lookup(
        non_pivots, non_pivots.groupBy("pivot").agg(num_blocks), "pivot", "inner"
    )
    group_key = F.struct(
        "pivot", _hash_partition_id(F.col("blocks")).alias("block")
    ).alias("group")
    grouped = with_block_counts.select(
        group_key, F.explode(F.array("doc_id", "pivot")).alias("doc_id")
    ).distinct()
    return grouped.withColumn("component_id", F.col("doc_id"))


def _prune_large_buckets(
    members: DataFrame,
    candidates: DataFrame,
    minhash: MinHash,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Prune large buckets and add a ``side`` column such that comparing only across sides loses no edges.

    Each large bucket is split in two. One compares the texts that can be the smaller of a pair (``may_lead``) with
    each other. The other compares them with texts that can only be the larger. Texts that can be neither are dropped.
    """
    by_component = members.withColumn("side", F.col("component_id"))
    bucket_flags = members.groupBy("bucket").agg(
        (F.count_distinct("component_id") > _LARGE_BUCKET_THRESHOLD).alias("is_crowded")
    )
    large_buckets = checkpoint(bucket_flags.filter("is_crowded").select("bucket"))
    if large_buckets.isEmpty():
        return by_component
    large_bucket_rows = join_lookup(by_component, large_buckets, "bucket", "left_semi")
    texts = join_listed(
        candidates,
        checkpoint(large_bucket_rows.select("doc_id", "component_id").distinct()),
        "doc_id",
        "inner",
    )
    filtered = join_lookup(
        large_bucket_rows,
        checkpoint(_apply_prefix_filter(texts, minhash, checkpoint)),
        "doc_id",
        "inner",
    )
    by_role = filtered.withColumns(
        {"bucket": F.bitwise_not("bucket"), "side": F.col("may_lead").cast("long")}
    )
    split_buckets = filtered.filter("may_lead").union(by_role).drop("may_lead")
    return checkpoint(
        join_lookup(by_component, large_buckets, "bucket", "left_anti").unionByName(
            split_buckets
        )
    )


def _apply_prefix_filter(
    texts: DataFrame, minhash: MinHash, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the documents that could match one in another component, with a ``may_lead`` flag.

    This is the prefix filter (Xiao et al., 2008). At threshold ``t``, both texts of a matching pair share at least
    ``t`` of their shingles, and the smaller or equal-sized one at least ``2t / (1 + t)``. ``may_lead`` marks the
    documents that meet this stricter bound.
    """

    def hash_shingles(batch: pa.Array) -> list[list[np.ndarray]]:
        return [[hashes.view(np.int64) for hashes in minhash.shingle_hashes(batch)]]

    doc_cols = ("doc_id", "n_shingles")
    threshold_pct = minhash.similarity_pct
    shingle_sets = checkpoint(
        with_struct_fields(
            texts, compute_text_struct(hash_shingles, "hashes array<long>")
        ).select(*doc_cols, "component_id", "hashes")
    )
    num_shared = F.col("shared")
    size = F.col("n_shingles")
    candidates = _count_shared_shingles(shingle_sets, checkpoint).filter(
        100 * num_shared >= threshold_pct * size
    )
    return candidates.groupBy("doc_id").agg(
        F.bool_or((100 + threshold_pct) * num_shared >= 2 * threshold_pct * size).alias(
            "may_lead"
        )
    )


def _count_shared_shingles(
    shingle_sets: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Count each text's ``hashes`` that are ``shared`` with another component, by subtracting the private ones.

    A shingle is private if it occurs in only one component. Template shingles emit two rows per chunk and are
    dropped after the aggregation. A shingle that occurs once carries its document key through the aggregation,
    so only shingles repeated within a single component need to be joined back.
    """
    doc_cols = ("doc_id", "n_shingles")
    is_singleton = F.count("*") == 1
    schema = "doc_id long, n_shingles long, component_id long, shingle long"
    shingles = shingle_sets.select(*doc_cols, "component_id", "hashes").mapInArrow(
        _emit_shingle_occurrences, schema
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        (F.min("component_id") == F.max("component_id")).alias("is_private"),
        F.when(~is_singleton, F.col("shingle")).alias("repeated"),
        *(F.when(is_singleton, F.min(name)).alias(name) for name in doc_cols),
    )
    private_counts = checkpoint(
        shingle_stats.filter("is_private").groupBy("repeated", *doc_cols).count()
    )
    repeated_shingles = private_counts.select(
        F.col("repeated").alias("shingle")
    ).dropna()
    repeated_counts = (
        join_lookup(shingles, repeated_shingles, "shingle", "left_semi")
        .groupBy(*doc_cols)
        .count()
    )
    deductions = (
        private_counts.filter("repeated IS NULL")
        .drop("repeated")
        .union(repeated_counts)
        .select(*doc_cols, -F.col("count"))
    )
    terms = shingle_sets.select(*doc_cols, F.size("hashes").alias("term")).union(
        deductions
    )
    return terms.groupBy(*doc_cols).agg(F.sum("term").alias("shared"))


def _build_block_pairs(
    members: DataFrame,
    block_weight: int,
    checkpoint: Callable[[DataFrame], DataFrame],
    side: str = "component_id",
) -> DataFrame:
    """Build groups of at most two blocks that cover every pair in a bucket with different ``side`` values.

    In a multi-block bucket, the largest side fills the last blocks, which need not be compared with each other.
    """
    side_stats = members.groupBy("bucket", side).agg(
        F.sum(_doc_weight()).alias("weight"), F.count("*").alias("n")
    )
    largest_side = F.max_by(side, "weight")
    needs_split = F.sum("weight") > 2 * block_weight
    minor_blocks = _block_count(
        F.sum("weight") - F.max("weight"), F.sum("n"), block_weight
    )
    layouts = side_stats.groupBy("bucket").agg(
        F.count("*").alias("components"),
        largest_side.alias("largest"),
        F.when(needs_split, minor_blocks).otherwise(1).alias("minor_blocks"),
        F.when(needs_split, _block_count(F.max("weight"), F.sum("n"), block_weight))
        .otherwise(0)
        .alias("major_blocks"),
    )
    multi_side_layouts = checkpoint(
        layouts.filter(F.col("components") > 1).drop("components")
    )
    with_layout = join_lookup(members, multi_side_layouts, "bucket", "inner")

    num_minor = F.col("minor_blocks")
    num_major = F.col("major_blocks")
    in_major = (num_major > 0) & (F.col(side) == F.col("largest"))
    block_id = F.when(in_major, num_minor + _hash_partition_id(num_major)).otherwise(
        _hash_partition_id(num_minor)
    )
    other_block_id = F.explode(
        F.sequence(
            F.lit(0), F.when(in_major, num_minor).otherwise(num_minor + num_major) - 1
        )
    )
    replicated = with_layout.select(
        "*", block_id.alias("own"), other_block_id.alias("other")
    ).filter("own != other OR major_blocks = 0")
    group_key = F.struct(
        "bucket",
        F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"),
    )
    return replicated.select(group_key.alias("group"), "doc_id", "component_id")


def _screen_candidate_groups(
    block_pairs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the members of each block pair that pass signature screening, deduplicating groups across bands."""
    schema = "doc_ids array<long>, component_ids array<long>"
    groups = (
        _collect_group_members(block_pairs, candidates.drop("text"))
        .mapInArrow(partial(_screen_batches, minhash), schema)
        .distinct()
    )
    group_key = F.unhex(F.sha2(F.col("doc_ids").cast("string"), 256))
    rows = groups.select(
        group_key.alias("group"),
        F.arrays_zip("doc_ids", "component_ids").alias("members"),
    )
    return rows.select("group", F.inline("members")).toDF(
        "group", "doc_id", "component_id"
    )


def _find_verified_edges(
    groups: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    return _collect_group_members(groups, candidates).mapInArrow(
        partial(_verify_batches, minhash), "node long, root long"
    )


def _collect_group_members(groups: DataFrame, candidates: DataFrame) -> DataFrame:
    rows = groups.join(candidates.drop("pivot"), "doc_id")
    member = F.struct(*(name for name in rows.columns if name != "group"))
    return (
        rows.repartition("group")
        .groupBy("group")
        .agg(F.collect_list(member).alias("members"))
        .select("members")
    )


def _emit_shingle_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        end_offsets = np.cumsum(
            batch["hashes"].value_lengths().to_numpy(), dtype=np.int64
        )
        splits = np.flatnonzero(np.diff(end_offsets // _CHUNK_SHINGLES)) + 1
        yield from (
            _prune_shingle_occurrences(batch.take(chunk))
            for chunk in np.split(np.arange(len(batch)), splits)
        )


def _prune_shingle_occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Explode ``hashes`` into ``shingle`` rows, keeping every occurrence of shingles seen in only one component.

    For each other shingle, keep just two occurrences from different components.
    """
    shingles = batch["hashes"].flatten().to_numpy()
    row_indices = batch["hashes"].value_parent_indices().to_numpy()
    components = batch["component_id"].to_numpy()[row_indices]
    order = np.lexsort((components, shingles))
    _, starts, counts = np.unique(
        shingles[order], return_index=True, return_counts=True
    )
    first_indices = order[starts]
    last_indices = order[starts + counts - 1]
    keep = np.empty(len(order), bool)
    keep[order] = np.repeat(
        components[first_indices] == components[last_indices], counts
    )
    keep[first_indices] = keep[last_indices] = True
    return (
        batch.drop_columns("hashes")
        .take(row_indices[keep])
        .append_column("shingle", pa.array(shingles[keep]))
    )


class _CandidateGroup:
    """A group of candidate documents. Members with equal ``labels`` are known to be connected."""

    def __init__(self, members: pa.StructArray, minhash: MinHash):
        self.doc_ids, self.components, self._sizes = (
            members.field(name).to_numpy()
            for name in ("doc_id", "component_id", "n_shingles")
        )
        self.labels = self.components.copy()
        self._signatures = (
            members.field("signature").flatten().to_numpy().reshape(len(members), -1)
        )
        self._minhash = minhash

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each member with the later, not yet connected members that pass the size and signature filters."""
        for member, size in enumerate(self._sizes[:-1]):
            others = (
                member
                + 1
                + np.flatnonzero(self.labels[member + 1 :] != self.labels[member])
            )
            sizes = self._sizes[others]
            others = others[
                100 * np.minimum(sizes, size)
                >= self._minhash.similarity_pct * np.maximum(sizes, size)
            ]
            if len(others):
                yield member, others[
                    self._minhash.may_link(
                        self._signatures[member], self._signatures[others]
                    )
                ]

    def connect(self, member: int, others: np.ndarray | int) -> None:
        """Assign the label of ``member`` to ``others`` and everything connected to them."""
        self.labels[np.isin(self.labels, self.labels[others], kind="sort")] = (
            self.labels[member]
        )


def _screen_batches(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"doc_ids": pa.list_(pa.int64()), "component_ids": pa.list_(pa.int64())}
    )
    for batch in batches:
        doc_ids, component_ids = [], []
        for members in batch["members"]:
            group = _CandidateGroup(members.values, minhash)
            is_candidate = np.zeros(len(members), bool)
            for member, others in group.candidates():
                is_candidate[others] = True
                is_candidate[member] |= len(others) > 0
            if is_candidate.any():
                unique_ids, first_indices = np.unique(
                    group.doc_ids[is_candidate], return_index=True
                )
                doc_ids.append(unique_ids)
                component_ids.append(group.components[is_candidate][first_indices])
        yield pa.record_batch(
            {"doc_ids": doc_ids, "component_ids": component_ids}, schema=schema
        )


def _verify_batches(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            edge
            for members in batch["members"]
            for edge in _find_spanning_edges(members.values, minhash)
        ]
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        yield pa.record_batch({"node": endpoints[:, 0], "root": endpoints[:, 1]})


def _find_spanning_edges(
    members: pa.StructArray, minhash: MinHash
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of edges between components that connects all near-duplicates in a group."""
    group = _CandidateGroup(members, minhash)
    texts = members.field("text").cast(pa.large_binary())
    vocab: dict[bytes, int] = {}

    @cache
    def encode_shingles(member: int) -> np.ndarray:
        shingles = minhash.shingle_set(texts[member].as_py())
        return np.fromiter(
            (vocab.setdefault(shingle, len(vocab)) for shingle in shingles),
            np.intp,
            len(shingles),
        )

    for member, others in group.candidates():
        if len(others):
            for other in others[
                minhash.links(
                    encode_shingles(member), list(map(encode_shingles, others.tolist()))
                )
            ]:
                if group.labels[other] != group.labels[member]:
                    group.connect(member, other)
                    yield group.components[member], group.components[other]

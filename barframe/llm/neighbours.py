"""Nearest-neighbour search by cosine similarity, implemented as a block matrix join.

Queries and candidates are hash-partitioned into blocks of bounded size, and each block pair is processed in one
task. There, tiled 8-bit dot products prune nearly all pairs, and the rest are rescored and merged in heaps; see
``tiles``. Each task emits only the top k results per query.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barframe.llm.frames import with_row_ids
from barframe.llm.tiles import search_block
from barframe.operators.keyed import top_n_per_key

# Target number of vector components per block.
BLOCK_VALUES = 8_000_000

_MAX_TASKS = 100_000
_CELL_KEY_COLUMNS = ("query_block", "candidate_block", "dimensions")
_NEIGHBOUR_DTYPE = np.dtype(
    [("place", np.int64), ("vec_id", np.int64), ("score", np.float64)]
)


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return up to ``k`` nearest vectors for each query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; others are ignored. The score is the double-precision
    cosine similarity of the original vectors, and ties go to the lower id. Each query is compared with every vector
    that has the same dimension, however large, and a different id. Neither input is deduplicated.

    Rows with a null id are ignored, as are vectors that are null, empty or zero, or contain a null or non-finite
    component. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("at least one neighbour must be asked for")
    valid_queries = with_row_ids(_filter_valid_vectors(queries), "query_row")
    candidates = _filter_valid_vectors(vectors)
    num_query_blocks = _block_count(valid_queries, block_values)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_candidate_blocks = max(
        _block_count(vectors, block_values), parallelism // num_query_blocks
    )
    # Include the partition id in the hash so that rows with the same id are also spread across blocks.
    candidate_block = F.pmod(
        F.xxhash64("vec_id", F.spark_partition_id()), F.lit(num_candidate_blocks)
    )
    query_block = F.pmod(F.xxhash64("query_row"), F.lit(num_query_blocks))
    sides = (
        valid_queries.withColumn("query_block", query_block).withColumn(
            "candidate_block", _explode_block_ids(num_candidate_blocks)
        ),
        candidates.withColumn("candidate_block", candidate_block).withColumn(
            "query_block", _explode_block_ids(num_query_blocks)
        ),
    )
    # Each cell (block pair) is compute-heavy for its size, so over-partition to make cells rarely share a task.
    num_partitions = min(4 * num_query_blocks * num_candidate_blocks, _MAX_TASKS)
    left, right = (
        side.repartition(num_partitions, *_CELL_KEY_COLUMNS).groupBy(*_CELL_KEY_COLUMNS)
        for side in sides
    )
    schema = "query_row long, query_id long, vec_id long, score double"
    neighbours = left.cogroup(right).applyInArrow(partial(_search_cell, k), schema)
    ranked = top_n_per_key(
        neighbours, ["query_row"], [F.desc("score"), F.asc("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.size("embedding").alias("dimensions"),
    )
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    return rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _block_count(vectors: DataFrame, block_values: int) -> int:
    return math.ceil(
        (vectors.agg(F.sum(F.array_size("embedding"))).first()[0] or 1) / block_values
    )


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1).cast("long")))


def _search_cell(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    has_pairs = queries.num_rows and candidates.num_rows
    neighbours = np.fromiter(
        (
            search_block(
                *_unpack_embeddings(queries), *_unpack_embeddings(candidates), k
            )
            if has_pairs
            else ()
        ),
        _NEIGHBOUR_DTYPE,
    )
    query_keys = queries.select(["query_row", "vec_id"]).take(neighbours["place"])
    return pa.table(
        [*query_keys.columns, neighbours["vec_id"], neighbours["score"]],
        ["query_row", "query_id", "vec_id", "score"],
    )


def _unpack_embeddings(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), pc.list_flatten(
        table["embedding"]
    ).to_numpy().reshape(table.num_rows, -1)

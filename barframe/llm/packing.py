"""Pack document pieces into training sequences using an island-model genetic algorithm.

Pieces are sorted by length and assigned round-robin to pools of bounded size, so each pool matches the corpus's
length distribution and packs about as efficiently as the full corpus would. Each pool evolves on several islands,
one DataFrame row per island. Between epochs, a shuffle migrates each island's best packing to the next island in
a ring topology. The search only uses lengths; the remaining columns are shuffled once, at the end.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barframe.functions.text import named
from barframe.llm.frames import unique_column_name, with_row_numbers, with_row_ids
from barframe.llm.genetic import Island
from barframe.operators.keyed import first_per_key
from barframe.scratch import materialize, workspace

_ISLAND_SCHEMA = (
    "pool long, island int, lengths array<int>, population array<array<int>>, bins long"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. ``children`` is the number of offspring per island per epoch."""

    pool_size: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 30
    seed: int = 0


def pack_pieces(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``. Sequences fill from 0 without gaps; their ids are not contiguous.

    The input must have ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``; any other length raises
    ``ValueError``. A full-length piece gets its own sequence. Duplicate rows and null ids are packed normally.
    Length ties are broken by a hash of the id, so the result does not depend on input partitioning. Empty input
    returns no rows. Existing ``sequence_id`` and ``offset`` columns are overwritten; all others pass through.
    """
    row_id_col = unique_column_name(pieces, "row_id")
    indexed = with_row_ids(pieces.drop("sequence_id", "offset"), row_id_col)
    items = indexed.select(
        F.col(row_id_col).alias("row_id"),
        "length",
        F.xxhash64("doc_id", "piece").alias("shuffled"),
    )
    length = F.col("length")
    count_exprs = (
        F.count("*"),
        F.count_if(length == capacity),
        F.count_if(length.between(1, capacity)),
    )
    n_total, n_full, n_valid = items.agg(*count_exprs).first()
    if n_valid < n_total:
        raise ValueError(
            f"{n_total - n_valid} pieces do not have a length from 1 to {capacity}"
        )

    ranked = with_row_numbers(
        items, "rank", [length.desc(), F.col("shuffled"), F.col("row_id")]
    )
    full_placements = ranked.filter(length == capacity).select(
        "row_id", F.col("rank"), F.lit(0).cast("long")
    )
    n_pools = max(-(-(n_total - n_full) // config.pool_size), 1)
    pooled = ranked.filter(length < capacity).withColumn(
        "pool", F.col("rank") % n_pools
    )
    binned = _assign_bins(
        pooled, _find_best_packings(pooled, n_pools, capacity, config)
    )
    pooled_placements = binned.select(
        "row_id", n_full + F.col("bin").cast("long") * n_pools + F.col("pool"), "offset"
    )
    placements = full_placements.union(pooled_placements).toDF(
        row_id_col, "sequence_id", "offset"
    )
    return (
        indexed.join(placements, row_id_col)
        .select(*map(named, indexed.columns), "sequence_id", "offset")
        .drop(row_id_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``token_ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    ).alias("pieces")
    pieces = F.col("pieces")
    token_ids = F.aggregate(
        pieces["token_ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )


def _find_best_packings(
    pooled: DataFrame, n_pools: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return the best ``packing`` found for each ``pool`` across all of its islands."""
    spark = pooled.sparkSession
    lengths = F.sort_array(
        F.collect_list(F.col("length").cast("int")), asc=False
    ).alias("lengths")
    island_ids = F.explode(F.lit(list(range(config.islands)))).alias("island")
    empty_population = F.array().cast("array<array<int>>").alias("population")
    islands = (
        pooled.groupBy("pool")
        .agg(lengths)
        .select("pool", island_ids, "lengths", empty_population)
    )
    # Island rows are small but expensive to compute, so their partitions must not be coalesced by size.
    tasks = min(
        n_pools * config.islands, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    with workspace(spark) as store:
        for epoch in range(config.epochs):
            if epoch:
                epoch_input = _migrate(islands, config.islands, tasks)
            else:
                epoch_input = islands.repartition(tasks, "pool", "island")
            islands = store(
                epoch_input.mapInArrow(
                    partial(_evolve, capacity, config, epoch), _ISLAND_SCHEMA
                )
            )
        best_per_island = islands.select(
            "pool", "bins", "island", F.col("population")[0].alias("packing")
        )
        return materialize(
            first_per_key(best_per_island, ["pool"], F.struct("bins", "island")).select(
                "pool", "packing"
            )
        )


def _migrate(islands: DataFrame, ring_size: int, tasks: int) -> DataFrame:
    """Copy each island's best packing into the population of the next island in the ring."""
    populations = islands.select("pool", "island", "lengths", "population")
    elites = islands.select(
        "pool",
        (F.col("island") + 1) % ring_size,
        F.lit(None),
        F.slice("population", 1, 1),
    )
    merged_population = F.flatten(F.sort_array(F.collect_list("population"))).alias(
        "population"
    )
    grouped = (
        populations.union(elites)
        .repartition(tasks, "pool", "island")
        .groupBy("pool", "island")
    )
    return grouped.agg(
        F.first("lengths", ignorenulls=True).alias("lengths"), merged_population
    )


def _evolve(
    capacity: int,
    config: EvolutionConfig,
    epoch: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx in range(len(batch)):
            row = batch.slice(row_idx, 1).select(["pool", "island", "lengths"])
            rng = np.random.default_rng(
                [config.seed, epoch, row["pool"][0].as_py(), row["island"][0].as_py()]
            )
            island = Island(
                row["lengths"].flatten().to_numpy().astype(np.int64), capacity, rng
            )
            parents = [
                packing.values.to_numpy() for packing in batch["population"][row_idx]
            ]
            parents = parents or island.founders(config.population)
            best = island.evolve(parents, config.population, config.children)
            population = pa.array([best], pa.list_(pa.list_(pa.int32())))
            bins = pa.array([island.cost(best[0])[0]])
            yield row.append_column("population", population).append_column(
                "bins", bins
            )


def _assign_bins(pooled: DataFrame, packings: DataFrame) -> DataFrame:
    """Add each piece's ``bin`` and ``offset``. A packing lists the bins of its pool's pieces in rank order."""
    rank_window = Window.partitionBy("pool").orderBy("rank")
    numbered = pooled.withColumn("item", F.row_number().over(rank_window)).join(
        packings, "pool"
    )
    binned = numbered.withColumn("bin", F.element_at("packing", F.col("item"))).drop(
        "packing"
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("pool", "bin").orderBy("rank")
    )
    return binned.withColumn("offset", cumulative_length - F.col("length"))

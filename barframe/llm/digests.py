"""Checksums of id lists that may be too large to fit in a single row."""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

_ROWS_PER_BATCH = 10_000


def id_list_digests(
    df: DataFrame, key: str, id_column: str, run_bits: int = 16
) -> DataFrame:
    """Return each ``key`` with the hex ``sha256`` of its distinct, non-null ids, sorted ascending and comma-joined.

    Ids are sorted and serialized in parallel, in runs of up to ``2 ** run_bits``. SHA-256 cannot be parallelized,
    so each key's runs are then streamed through it in order, one at a time.
    """
    ids = df.select(
        F.col(key).alias("key"), F.col(id_column).cast("long").alias("id")
    ).dropna(subset="id")
    serialized_ids = F.array_join(
        F.sort_array(F.collect_set("id")).cast("array<string>"), ","
    ).alias("text")
    runs = ids.groupBy("key", F.shiftright("id", run_bits).alias("run")).agg(
        serialized_ids
    )
    sorted_runs = runs.repartition("key").sortWithinPartitions("key", "run").drop("run")
    return sorted_runs.mapInArrow(
        partial(_digest_batches, to_arrow_schema(sorted_runs.schema)),
        sorted_runs.schema,
    ).toDF(key, "sha256")


def _digest_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    runs = (run for batch in batches for run in zip(*batch.to_pydict().values()))
    digests = (
        (key, _joined_digest(text for _, text in group))
        for key, group in groupby(runs, itemgetter(0))
    )
    while batch_rows := list(islice(digests, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)


def _joined_digest(texts: Iterator[str]) -> str:
    digest = hashlib.sha256(next(texts).encode())
    for text in texts:
        digest.update(f",{text}".encode())
    return digest.hexdigest()

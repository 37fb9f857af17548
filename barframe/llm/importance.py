"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Both corpora are modelled as bags of hashed unigrams and bigrams, counted over all their documents. A
document's weight is the ratio of its probabilities under the two models. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to their weights.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barframe.llm.batches import chunk_slices, compute_text_struct
from barframe.llm.frames import (
    coalesce_text,
    uniform_hash,
    unique_column_name,
    with_struct_fields,
    with_row_numbers,
    with_row_ids,
)
from barframe.llm.words import WORD_PUNCTUATION_TABLE, Words

BUCKETS = 10_000


def count_ngrams(docs: DataFrame, n_buckets: int = BUCKETS) -> np.ndarray:
    """Count the n-grams in each hash bucket across all texts. Counts are pre-aggregated per task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                totals += np.bincount(
                    _hash_ngrams(batch["text"][chunk], n_buckets)[1],
                    minlength=n_buckets,
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = docs.select(coalesce_text().alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    bucket_totals = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros(n_buckets, np.int64)
    counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["n"].to_numpy()
    return counts


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, n_buckets: int = BUCKETS
) -> np.ndarray:
    """Return each bucket's log probability under the target model minus that under the raw model.

    The target model is smoothed towards the raw one, so an empty target gives all documents equal weight.
    """
    target_counts = count_ngrams(target, n_buckets)
    raw_counts = count_ngrams(raw, n_buckets)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    return np.log(
        (target_counts / raw_probs + n_buckets) / (target_counts.sum() + n_buckets)
    )


def with_log_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add ``n_ngrams`` and ``log_weight``, the sum of the log ratios of each document's n-grams.

    Both are 0 for null texts and texts without words. Texts are never truncated. Each input row produces one
    output row, including duplicates and rows with a null id; empty input returns no rows. Existing columns with
    the two output names are replaced; all others pass through.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_log_weights(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_indices, buckets = _hash_ngrams(texts, len(broadcast_ratios.value))
        return np.bincount(text_indices, minlength=len(texts)), np.bincount(
            text_indices, broadcast_ratios.value[buckets], len(texts)
        )

    return with_struct_fields(
        docs,
        compute_text_struct(compute_log_weights, "n_ngrams long, log_weight double"),
    )


def resample(weighted_docs: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Add ``gumbel_key``, ``draw`` (the zero-based sampling rank) and ``kept``, true for the top ``fraction`` of rows.

    The sample size is rounded to an integer. The noise depends only on ``doc_id`` and ``seed``, so a rerun
    draws the same sample. Texts without words rank last, and ties get consecutive ranks in arbitrary
    order. All columns are sorted and materialized, so drop the text first and join it back afterwards.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share must lie between 0 and 1, not {fraction}")
    gumbel_noise = -F.log(-F.log(uniform_hash(F.lit(seed), "doc_id")))
    row_id_col = unique_column_name(weighted_docs, "row_id")
    keyed = with_row_ids(
        weighted_docs.withColumn("gumbel_key", F.col("log_weight") + gumbel_noise),
        row_id_col,
    )
    ranked = with_row_numbers(
        keyed, "draw", [F.col("n_ngrams") == 0, F.desc("gumbel_key"), F.col(row_id_col)]
    )
    return ranked.drop(row_id_col).withColumn(
        "kept", F.col("draw") < round(fraction * keyed.count())
    )


def _hash_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    # Preserve case and punctuation because they are strong quality signals.
    return Words.of(texts, WORD_PUNCTUATION_TABLE, fold_case=False).ngram_buckets(
        2, n_buckets
    )

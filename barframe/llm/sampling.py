"""Size-limited sampling of labelled texts for classifier training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barframe.llm.frames import uniform_hash
from barframe.scratch import materialize, workspace

MAX_CLASSES = 2_000


@dataclass(frozen=True)
class SampleBound:
    """The maximum number of rows and total text bytes in a training sample."""

    rows: int
    text_bytes: int


def balanced_sample(
    examples: DataFrame, label_col: str, bound: SampleBound
) -> DataFrame:
    """Sample distinct, untruncated rows within ``bound``, roughly balancing bytes across labels with enough data.

    Every label gets at least one row; ``ValueError`` is raised if the bound is too small for that. The sample depends
    only on row values, not on order, partitioning or duplicates. Rows with a null text or label are excluded, as is
    any text larger than a quarter of the byte budget.
    """
    size = F.octet_length("text").cast("long")
    row_hash = uniform_hash(*examples.columns)
    eligible = examples.where(
        F.col(label_col).isNotNull() & (size <= bound.text_bytes // 4)
    )
    with workspace(examples.sparkSession) as store:
        candidates = store(
            eligible.select(label_col, row_hash, size)
            .toDF("label", "draw", "size")
            .distinct()
        )
        class_stats = _collect_class_stats(candidates, "label", F.min("draw"))
        priority = (
            F.col("draw") - _get_class_field(class_stats, "label", 2)
        ) * _get_class_field(class_stats, "label", 1)
        sampled = (
            candidates.orderBy(priority, "draw").limit(bound.rows).toArrow().to_pandas()
        )
    sampled["held"] = sampled.groupby("label")["size"].cumsum() - sampled["size"]
    interleaved = sampled.sort_values("held", kind="stable")
    thresholds = (
        interleaved[interleaved["size"].cumsum() <= bound.text_bytes]
        .groupby("label")["draw"]
        .max()
    )
    if len(thresholds) < len(class_stats):
        raise ValueError(
            f"{bound} leaves no room for {len(class_stats) - len(thresholds)} of the {len(class_stats)} labels"
        )
    return eligible.where(
        row_hash <= _get_class_field(list(thresholds.items()), label_col, 1)
    ).distinct()


def join_sampled_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, rows: int
) -> DataFrame:
    """Join documents on ``doc_id`` to a balanced sample of up to ``rows`` labels, broadcast to avoid shuffling text."""
    valid_labels = labels.dropna(subset=["doc_id", label_col])
    sampled = valid_labels.orderBy(
        uniform_hash(*valid_labels.columns)
        * _get_class_field(_collect_class_stats(valid_labels, label_col), label_col, 1)
    ).limit(rows)
    return docs.join(F.broadcast(materialize(sampled)), "doc_id")


def _collect_class_stats(
    examples: DataFrame, label_col: str, *extra_aggs: Column
) -> list[tuple]:
    """Collect each label with its row count and any additional aggregates."""
    class_stats = (
        examples.groupBy(label_col)
        .agg(F.count("*"), *extra_aggs)
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(class_stats) > MAX_CLASSES:
        raise ValueError(f"there are more than {MAX_CLASSES} different labels")
    return class_stats


def _get_class_field(
    class_stats: list[tuple], label_col: str, field_index: int
) -> Column:
    """Look up a field of the ``class_stats`` tuple whose first element matches each row's label."""
    if not class_stats:
        return F.lit(1)
    entries = (
        F.lit(value) for row in class_stats for value in (row[0], row[field_index])
    )
    return F.try_element_at(F.create_map(*entries), F.col(label_col))

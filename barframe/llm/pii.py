"""Detect and redact PII using gradient boosting over candidate spans.

Rule-based matches are always redacted. In addition, high-recall patterns generate overlapping candidate spans,
boosted trees score each one on format and context features, and a calibrated threshold per kind selects which
to redact. The model is small and is broadcast, so the corpus is not shuffled.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barframe.llm.batches import compute_text_struct
from barframe.llm.boosting import BoostedTrees, fit_boosted_trees
from barframe.llm.frames import with_struct_fields
from barframe.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from barframe.llm.pii_examples import generate_synthetic_examples
from barframe.llm.pii_patterns import (
    PREFILTER_REGEX,
    MODEL_BASED_KINDS,
    KINDS,
    Span,
    candidates,
    find_rule_based_spans,
)
from barframe.llm.sampling import SampleBound, balanced_sample

SAMPLE_BOUND = SampleBound(rows=20_000, text_bytes=16 << 20)
PROSE_BOUND = SampleBound(rows=1_000, text_bytes=256 << 10)

_RESULT_SCHEMA = "pii_spans array<struct<kind: string, start: int, end: int, probability: double>>, redacted_text string"
_CALIBRATION_STRIDE = 4
_CANDIDATES_PER_BATCH = 4096
_MAX_WORD_CHARS = 100

# Minimum intersection over union for a candidate to match an annotated span.
_MIN_OVERLAP = 0.8

# Cap thresholds at 0.5 so that probable PII is redacted even if the recall target allows a higher threshold.
_THRESHOLD_RANGE = (0.05, 0.5)


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, a linear calibration from their margins to log odds, and a decision threshold per kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probabilities(self, features: Sequence[list[float]]) -> np.ndarray:
        """Return the calibrated probability that each candidate is PII of its kind."""
        return sigmoid(
            self.slope * self.trees.margins(np.array(features, float)) + self.intercept
        )

    def find(self, text: str) -> dict[Span, float]:
        """Return the spans to redact and their probabilities, ordered by ``KINDS`` and then by start offset.

        Candidates are selected in descending order of probability, skipping any that are already fully covered.
        """
        detections = dict.fromkeys(find_rule_based_spans(text), 1.0)
        is_redacted = np.zeros(len(text), bool)
        for span in detections:
            is_redacted[span.start : span.end] = True
        pending = (
            candidate
            for candidate in candidates(text)
            if not is_redacted[slice(*candidate[0][1:])].all()
        )
        accepted = []
        while batch := list(islice(pending, _CANDIDATES_PER_BATCH)):
            spans, features = zip(*batch)
            scored = zip(self.probabilities(features).tolist(), spans)
            accepted += [
                (prob, span)
                for prob, span in scored
                if prob >= self.thresholds[span.kind]
            ]
        for prob, span in sorted(accepted, reverse=True):
            if not is_redacted[span.start : span.end].all():
                is_redacted[span.start : span.end] = True
                detections[span] = prob
        return {
            span: detections[span]
            for span in sorted(
                detections, key=lambda span: (KINDS.index(span.kind), *span[1:])
            )
        }


def fit_pii_model(
    annotated: DataFrame, bound: SampleBound = SAMPLE_BOUND, recall: float = 0.98
) -> PiiModel:
    """Fit a model on a sample, limited by ``bound``, of rows with ``text`` and ``spans`` of (kind, start, end).

    Rows where either column is null are skipped. Span kinds come from ``MODEL_BASED_KINDS``.
    """
    labeled = annotated.filter(F.col("spans").isNotNull()).select(
        "text", "spans", (F.size("spans") > 0).alias("any")
    )
    sample = balanced_sample(labeled, "any", bound).collect()
    return fit_on_examples(
        sorted((row.text, [Span(*span) for span in row.spans]) for row in sample),
        recall,
    )


def fit_on_examples(
    examples: Iterable[tuple[str, Sequence[Span]]], recall: float = 0.98
) -> PiiModel:
    """Fit the trees on 75% of the texts, holding out the rest to calibrate them and tune thresholds for ``recall``."""
    rows = [
        (
            features,
            any(_spans_match(span, true_span) for true_span in true_spans),
            span.kind,
            idx % _CALIBRATION_STRIDE == 0,
        )
        for idx, (text, true_spans) in enumerate(examples, 1)
        for span, features in candidates(text)
    ]
    if all(is_holdout for *_, is_holdout in rows):
        raise ValueError("the examples hold no candidate spans to learn from")
    features, targets, kinds, holdout_mask = map(np.array, zip(*rows))
    trees = fit_boosted_trees(features[~holdout_mask], targets[~holdout_mask])
    margins, targets, kinds = (
        trees.margins(features[holdout_mask]),
        targets[holdout_mask],
        kinds[holdout_mask],
    )
    slope, intercept = _fit_platt_scaling(margins, targets)
    probs = sigmoid(slope * margins + intercept)
    raw_thresholds = {
        kind: np.quantile([*probs[targets & (kinds == kind)], 1.0], 1 - recall)
        for kind in MODEL_BASED_KINDS
    }
    thresholds = {
        kind: float(np.clip(threshold, *_THRESHOLD_RANGE))
        for kind, threshold in raw_thresholds.items()
    }
    return PiiModel(trees, slope, intercept, thresholds)


def fit_on_synthetic_spans(
    docs: DataFrame, bound: SampleBound = PROSE_BOUND, n_examples: int = 8_000
) -> PiiModel:
    """Fit and calibrate a model without annotations by inserting synthetic values into text sampled from ``docs``.

    Lines that may already contain PII are excluded because that PII would be unlabeled. If no lines remain, as
    with null texts or an empty table, random syllables are used as the surrounding text.
    """
    sample = balanced_sample(
        docs.select(F.col("text").cast("string"), F.lit(0).alias("all")), "all", bound
    ).collect()
    lines = (
        line
        for row in sorted(sample)
        for line in row.text.splitlines()
        if not re.search(PREFILTER_REGEX, line)
    )
    words = [
        word for line in lines for word in line.split() if len(word) <= _MAX_WORD_CHARS
    ]
    return fit_on_examples(generate_synthetic_examples(n_examples, prose=words))


@cache
def default_pii_model(n_examples: int = 8_000) -> PiiModel:
    """Return a model fitted on ``n_examples`` fully synthetic sentences."""
    return fit_on_examples(generate_synthetic_examples(n_examples))


def detect_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``pii_spans``, as returned by ``PiiModel.find``, and ``redacted_text``.

    Each group of overlapping spans is replaced by its kind in brackets, such as ``[EMAIL]``. Null and empty
    texts have no spans, and text without spans is returned unchanged. Long texts are never truncated. Each row
    is processed independently, including duplicates and rows without an id, and empty input returns no rows.
    Existing ``pii_spans`` and ``redacted_text`` columns are overwritten; all others pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def detect_batch(texts: pa.Array) -> tuple[list, list]:
        spans = [[]] * len(texts)
        redacted = [None] * len(texts)
        for row_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_REGEX)
        ).to_pylist():
            text = texts[row_idx].as_py()
            if detections := broadcast_model.value.find(text):
                spans[row_idx] = [(*span, prob) for span, prob in detections.items()]
                redacted[row_idx] = _redact(text, detections)
        return spans, redacted

    result = with_struct_fields(docs, compute_text_struct(detect_batch, _RESULT_SCHEMA))
    return result.withColumn("redacted_text", F.coalesce("redacted_text", "text"))


def _spans_match(candidate: Span, true_span: Span) -> bool:
    intersection = min(candidate.end, true_span.end) - max(
        candidate.start, true_span.start
    )
    union = max(candidate.end, true_span.end) - min(candidate.start, true_span.start)
    return candidate.kind == true_span.kind and intersection >= _MIN_OVERLAP * union


def _fit_platt_scaling(margins: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with smoothed targets. Return the identity calibration if either class is missing."""
    n_positive = np.count_nonzero(targets)
    n_negative = np.count_nonzero(~targets)
    if not n_positive or not n_negative:
        return 1.0, 0.0
    smoothed_targets = np.where(
        targets, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = SparseMatrix.from_dense(
        np.column_stack([margins, np.ones(len(margins))])
    )
    slope, intercept = fit_logistic(design_matrix, smoothed_targets, np.full(2, 1e-3))
    return float(slope), float(intercept)


def _redact(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])

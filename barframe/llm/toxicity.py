"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a linear model whose features are a text's hashed unigrams, stems and bigrams, plus the
probabilities of all earlier categories. Training uses out-of-fold probabilities, so later models learn how
reliable they are on unseen text. The chain is fitted on a bounded sample, then broadcast and applied to the
full text of every row without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barframe.functions.text import named
from barframe.llm.batches import chunk_slices, compute_text_struct
from barframe.llm.frames import with_struct_fields
from barframe.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from barframe.llm.sampling import SampleBound, balanced_sample
from barframe.llm.words import ALPHANUMERIC_TABLE, Words

SAMPLE_BOUND = SampleBound(rows=50_000, text_bytes=16 << 20)
BUCKETS = 1 << 22

# Words with the same prefix of this length also share a feature, which generalises to unseen inflections.
_STEM_BYTES = 6

# Feature selection thresholds: the minimum G statistic of an n-gram against the category, and the ratio
# its frequency inside the category must exceed relative to its frequency outside.
_MIN_EVIDENCE = 12.0
_MIN_RATIO = 2.0
_MAX_NGRAMS = 5_000
_NGRAM_PENALTY = 0.3
_INTERCEPT_PENALTY = 0.01
_KMEANS_ITERATIONS = 10


@dataclass(frozen=True)
class Presence:
    """Sparse binary features for ``count`` texts, stored as (text index, hash bucket) pairs."""

    count: int
    texts: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Presence":
        """Extract the distinct n-gram buckets of each text. Texts must be non-null."""
        text_indices, buckets = [], []
        for chunk in chunk_slices(texts):
            words = Words.of(texts[chunk], ALPHANUMERIC_TABLE)
            stems = Words(pc.binary_slice(words.values, 0, _STEM_BYTES), words.offsets)
            text_index, bucket = np.hstack(
                [words.ngram_buckets(2, BUCKETS), stems.ngram_buckets(1, BUCKETS)]
            )
            pairs = np.sort((text_index + chunk.start) * BUCKETS + bucket)
            pairs = pairs[np.diff(pairs, prepend=-1) > 0]
            text_indices.append((pairs // BUCKETS).astype(np.int32))
            buckets.append((pairs % BUCKETS).astype(np.int32))
        return cls(len(texts), np.concatenate(text_indices), np.concatenate(buckets))

    def recurring_in(self, text_mask: np.ndarray) -> tuple[np.ndarray, "Presence"]:
        """Return the buckets found in at least two selected texts, and a ``Presence`` reindexed to those buckets."""
        is_recurring = (
            np.bincount(self.buckets[text_mask[self.texts]], minlength=BUCKETS) > 1
        )
        new_indices = np.cumsum(is_recurring, dtype=np.int32) - 1
        entry_mask = is_recurring[self.buckets]
        return np.flatnonzero(is_recurring), Presence(
            self.count, self.texts[entry_mask], new_indices[self.buckets[entry_mask]]
        )

    def matrix(self, buckets: np.ndarray, previous_probs: np.ndarray) -> SparseMatrix:
        """Build one feature row per text: indicators for the sorted buckets, ``previous_probs`` and an intercept."""
        entry_mask = np.isin(self.buckets, buckets, kind="table")
        entries = (
            self.texts[entry_mask],
            buckets.searchsorted(self.buckets[entry_mask]),
            np.ones(np.count_nonzero(entry_mask)),
        )
        extra_features = SparseMatrix.from_dense(
            np.column_stack([previous_probs, np.ones(self.count)])
        )
        return SparseMatrix((self.count, len(buckets)), *entries).beside(extra_features)


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic regression model for one category. Weights follow the column order of ``Presence.matrix``."""

    buckets: np.ndarray
    weights: np.ndarray

    def predict(self, presence: Presence, previous_probs: np.ndarray) -> np.ndarray:
        """Return each text's probability, given one column of probabilities per earlier category."""
        return sigmoid(
            presence.matrix(self.buckets, previous_probs).times(self.weights)
        )


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category classifiers, in the order they are applied."""

    categories: tuple[str, ...]
    links: tuple[CategoryClassifier, ...]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return one column of probabilities per category. Texts without words score 0."""
        presence = Presence.of(texts)
        probabilities = np.zeros((len(texts), len(self.links)))
        for index, classifier in enumerate(self.links):
            probabilities[:, index] = classifier.predict(
                presence, probabilities[:, :index]
            )
        return (
            probabilities
            * (np.bincount(presence.texts, minlength=len(texts)) > 0)[:, None]
        )


def fit_chain(
    examples: DataFrame,
    categories: Sequence[str],
    bound: SampleBound = SAMPLE_BOUND,
    folds: int = 4,
) -> ClassifierChain:
    """Fit a chain, in ``categories`` order, on rows with a ``text`` and a 0/1 or boolean column per category.

    The sample stays within ``bound`` and is balanced between clean texts and those in any category. A null
    label is treated as unknown: the row is still used to train the other categories. Null texts are dropped and
    rows are deduplicated. A category with no positive example is never predicted.
    """
    return fit_on_texts(
        *_collect_training_sample(examples, categories, bound), categories, folds
    )


def fit_single_label_chain(
    examples: DataFrame,
    label_column: str,
    kinds: int = 3,
    bound: SampleBound = SAMPLE_BOUND,
    folds: int = 4,
) -> ClassifierChain:
    """Like ``fit_chain`` for a single label, first learning the subcategories ``kind_1``, ``kind_2`` and so on.

    Subcategories come from clustering the flagged texts on their discriminative n-grams. The label is predicted last.
    """
    texts, labels = _collect_training_sample(examples, [label_column], bound)
    categories = [*(f"kind_{number}" for number in range(1, kinds + 1)), label_column]
    return fit_on_texts(
        texts,
        np.hstack([cluster_flagged(texts, labels[:, 0] == 1, kinds), labels]),
        categories,
        folds,
    )


def cluster_flagged(texts: pa.Array, flagged: np.ndarray, kinds: int) -> np.ndarray:
    """Run spherical k-means on the discriminative n-grams of flagged texts and return one-hot cluster assignments.

    Each of the ``kinds`` clusters is seeded from the n-gram with the highest total weight among unassigned texts.
    A text with no discriminative n-gram stays unassigned, and a cluster stays empty if no text is left to seed it.
    """
    _, presence = Presence.of(texts).recurring_in(flagged)
    buckets, log_ratios = _select_discriminative_buckets(presence, flagged, ~flagged)
    entry_mask = flagged[presence.texts] & np.isin(presence.buckets, buckets)
    rows = presence.texts[entry_mask]
    columns = buckets.searchsorted(presence.buckets[entry_mask])
    features = SparseMatrix(
        (len(texts), len(buckets)), rows, columns, log_ratios[columns]
    )
    assignments = np.full(len(texts), -1)

    def compute_centroid(cluster: int) -> np.ndarray:
        total = np.bincount(
            columns, features.values * (assignments[rows] == cluster), len(buckets)
        )
        return total / (np.linalg.norm(total) or 1)

    for cluster in range(kinds if len(buckets) else 0):
        assignments[
            rows[(columns == compute_centroid(-1).argmax()) & (assignments[rows] == -1)]
        ] = cluster
    for _ in range(_KMEANS_ITERATIONS):
        similarity = np.column_stack(
            [features.times(compute_centroid(cluster)) for cluster in range(kinds)]
        )
        assignments = np.where(
            similarity.max(axis=1) > 0, similarity.argmax(axis=1), -1
        )
    return assignments[:, None] == np.arange(kinds)


def fit_on_texts(
    texts: pa.Array, targets: np.ndarray, categories: Sequence[str], folds: int = 4
) -> ClassifierChain:
    """Fit a chain on in-memory texts with one target column per category. NaN marks an unknown label."""
    buckets, presence = Presence.of(texts).recurring_in((targets == 1).any(axis=1))
    fold_ids = np.array(
        [xxhash.xxh3_64_intdigest(text) % folds for text in texts.to_pylist()]
    )
    out_of_fold = np.zeros(targets.shape)
    classifiers = []
    for index, labels in enumerate(targets.T):
        is_labelled = ~np.isnan(labels)
        previous_probs = out_of_fold[:, :index]
        classifier = _fit_category_classifier(
            presence, previous_probs, labels, is_labelled
        )
        classifiers.append(
            CategoryClassifier(buckets[classifier.buckets], classifier.weights)
        )
        for fold in range(folds if index + 1 < len(categories) else 0):
            is_held_out = fold_ids == fold
            fold_classifier = _fit_category_classifier(
                presence, previous_probs, labels, is_labelled & ~is_held_out
            )
            out_of_fold[is_held_out, index] = fold_classifier.predict(
                presence, previous_probs
            )[is_held_out]
    return ClassifierChain(tuple(categories), tuple(classifiers))


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add ``p_<category>`` per category, their maximum as ``toxicity``, and ``flagged`` (above ``threshold``).

    Probabilities assume the balanced class distribution of the training sample. A text that is null or has no
    words scores 0 in every category, and long texts are not truncated. Every row is scored, including duplicates
    and rows without an id; empty input gives empty output. Input columns that share a name with an output column
    are overwritten; all others pass through.
    """
    broadcast_chain = docs.sparkSession.sparkContext.broadcast(chain)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        probabilities = broadcast_chain.value.predict(texts)
        max_probs = probabilities.max(axis=1)
        return [*probabilities.T, max_probs, max_probs > threshold]

    fields = [f"`p_{category}` double" for category in chain.categories]
    return with_struct_fields(
        docs,
        compute_text_struct(
            score_batch, ", ".join([*fields, "toxicity double, flagged boolean"])
        ),
    )


def _collect_training_sample(
    examples: DataFrame, categories: Sequence[str], bound: SampleBound
) -> tuple[pa.Array, np.ndarray]:
    labels = F.array(
        *(named(name).cast("boolean").cast("double") for name in categories)
    )
    labelled = examples.select(
        F.col("text").cast("string"),
        labels.alias("labels"),
        F.array_max(labels).alias("any"),
    )
    sample = (
        balanced_sample(labelled, "any", bound)
        .withColumn("order", F.xxhash64("*"))
        .toArrow()
        .sort_by("order")
    )
    targets = sample["labels"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return sample["text"].combine_chunks(), targets.reshape(-1, len(categories))


def _fit_category_classifier(
    presence: Presence,
    previous_probs: np.ndarray,
    targets: np.ndarray,
    train_mask: np.ndarray,
) -> CategoryClassifier:
    buckets, log_ratios = _select_discriminative_buckets(
        presence, train_mask & (targets == 1), train_mask & (targets == 0)
    )
    all_features = presence.matrix(buckets, previous_probs)
    entry_mask = train_mask[all_features.rows]
    rows = (np.cumsum(train_mask) - 1)[all_features.rows[entry_mask]]
    shape = np.count_nonzero(train_mask), all_features.shape[1]
    train_features = SparseMatrix(
        shape, rows, all_features.columns[entry_mask], all_features.values[entry_mask]
    )
    # N-grams with a larger log-count ratio are regularised less (Wang and Manning, 2012).
    penalties = np.concatenate(
        [
            _NGRAM_PENALTY / log_ratios**2,
            np.ones(previous_probs.shape[1]),
            [_INTERCEPT_PENALTY],
        ]
    )
    return CategoryClassifier(
        buckets, fit_logistic(train_features, targets[train_mask], penalties)
    )


def _select_discriminative_buckets(
    presence: Presence, positive: np.ndarray, negative: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that are significantly more frequent in positive texts, and their log frequency ratios."""
    num_buckets = presence.buckets.max(initial=0) + 1
    observed = np.array(
        [
            np.bincount(
                presence.buckets[class_mask[presence.texts]], minlength=num_buckets
            )
            for class_mask in (positive, negative)
        ]
    )
    class_counts = np.array([[positive.sum()], [negative.sum()]]) + 1
    class_priors = class_counts / class_counts.sum()
    expected = np.maximum(observed.sum(axis=0), 1) * class_priors
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    log_ratios = np.subtract(*np.log(observed / class_priors + 1))
    selected = np.flatnonzero(
        (g_statistic >= _MIN_EVIDENCE) & (log_ratios > np.log(_MIN_RATIO))
    )
    selected = np.sort(
        selected[np.argsort(-g_statistic[selected], kind="stable")[:_MAX_NGRAMS]]
    )
    return selected, log_ratios[selected]

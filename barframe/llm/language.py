"""Language identification by averaged subword embeddings and a linear softmax (Joulin et al., 2017).

The model is fitted by stochastic gradient descent on a bounded sample, then broadcast and applied to the full
text of each document. Its size is fixed by ``BUCKETS`` and ``EMBEDDING_DIM``. A held-out part of the sample
calibrates the two rejection criteria: low confidence, and low subword coverage (out-of-distribution text).
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barframe.llm.batches import compute_text_struct
from barframe.llm.frames import with_struct_fields
from barframe.llm.sampling import SampleBound, balanced_sample

UNDETERMINED = "und"
SAMPLE_BOUND = SampleBound(rows=20_000, text_bytes=4 << 20)

_BUCKET_BITS = 18
BUCKETS = 1 << _BUCKET_BITS
EMBEDDING_DIM = 16

_MAX_SUBWORD_CHARS = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOCK_CHARS = 4096
_SPACE = ord(" ")

# Texts are split into sections of at most this many characters before sampling.
_SECTION_CHARS = 2_000
# Length range of training passages. Varying the length lets the model handle short documents too.
_PASSAGE_CHARS = (12, 600)
_LEARNING_RATE = 0.8
# Small samples are trained for extra epochs to reach roughly this many steps.
_MIN_TRAINING_STEPS = 10_000
_CALIBRATION_STRIDE = 8


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``seen`` marks the buckets seen in training; the rest have zero embeddings."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    seen: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    min_familiarity: float = 0.0

    def evidence(self, code_points: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the logits of the mean subword embedding and the fraction of subwords seen in training."""
        embedding_sum = np.zeros(EMBEDDING_DIM)
        num_seen = 0
        num_subwords = 0
        for start in range(0, len(code_points), _BLOCK_CHARS):
            buckets = _hash_subwords(
                code_points[start : start + _BLOCK_CHARS + _MAX_SUBWORD_CHARS - 1]
            )
            embedding_sum += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            num_seen += np.count_nonzero(self.seen.take(buckets))
            num_subwords += len(buckets)
        return embedding_sum / num_subwords @ self.weights, num_seen / num_subwords

    def predict(self, text: str, min_score: float) -> tuple[str, float, bool]:
        """Return the most likely language, its calibrated probability, and whether the text is rejected."""
        if not _has_letter(text):
            return UNDETERMINED, 0.0, True
        if not self.languages:
            return UNDETERMINED, 0.0, False
        logits, coverage = self.evidence(_normalize_code_points(text))
        score = float(_softmax(logits / self.temperature).max())
        return (
            self.languages[logits.argmax()],
            score,
            bool(score < min_score or coverage < self.min_familiarity),
        )


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    bound: SampleBound = SAMPLE_BOUND,
    epochs: int = 1,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on a sample limited by ``bound`` and balanced across the languages in ``label_col``.

    Long texts are sampled in sections from any position, so every language is represented regardless of text
    length; a bound too small for that raises an error. Only the text and label columns are read. Rows with a null
    label or no letters are ignored, and texts are deduplicated. The model does not depend on row order.
    """
    text = F.col("text").cast("string")
    split_text = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_SECTION_CHARS}}}"), 0)
    sections = F.explode_outer(
        F.when(F.octet_length(text) > _SECTION_CHARS, split_text).otherwise(
            F.array(text)
        )
    )
    labelled = docs.select(
        sections.alias("text"), F.col(label_col).cast("string").alias("label")
    )
    labelled = labelled.filter(F.col("text").rlike(r"\p{L}"))
    sample = sorted(
        (row.label, row.text)
        for row in balanced_sample(labelled, "label", bound).collect()
    )
    return fit_on_texts(
        [(label, text) for label, text in sample if _has_letter(text)], epochs, seed
    )


def fit_on_texts(
    examples: Sequence[tuple[str, str]], epochs: int = 1, seed: int = 0
) -> LanguageModel:
    """Fit a model on (language, text) pairs, holding out every eighth text of each language for calibration."""
    rng = np.random.default_rng(seed)
    languages = tuple(sorted({label for label, _ in examples}))
    training, calibration = [], []
    for language_id, language in enumerate(languages):
        for position, text in enumerate(
            (text for label, text in examples if label == language), 1
        ):
            passages = [
                (passage, language_id)
                for passage in _split_passages(_normalize_code_points(text), rng)
            ]
            (training if position % _CALIBRATION_STRIDE else calibration).extend(
                passages
            )
    model = _train_sgd(languages, training, epochs, rng)
    return _calibrate(model, calibration) if calibration else model


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``. Only the text column is read.

    A document is rejected if its score is below ``min_score`` or too few of its subwords were seen in
    training; it still gets the most likely language. A null text or one with no letters is labelled ``und`` with
    score 0 and rejected. A model fitted on no data labels all other texts ``und`` too, but does not reject them.

    Texts are never truncated, and ties are broken by language name. Every row gets its own result, including
    duplicates and rows with a null id. Empty input gives empty output. Existing columns with the three output
    names are overwritten; all others pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> list[list]:
        predictions = [
            broadcast_model.value.predict(text, min_score) for text in texts.to_pylist()
        ]
        return [[prediction[field] for prediction in predictions] for field in range(3)]

    return with_struct_fields(
        docs,
        compute_text_struct(
            predict_batch, "lang_pred string, score double, rejected boolean"
        ),
    )


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@cache
def _word_character_mask() -> np.ndarray:
    """Return a mask, indexed by code point, that is true for letters and combining marks."""
    return np.fromiter(
        (
            unicodedata.category(chr(code))[0] in "LM"
            for code in range(sys.maxunicode + 1)
        ),
        bool,
    )


def _normalize_code_points(text: str) -> np.ndarray:
    """Return the code points of the lowercased words, separated and surrounded by single spaces."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    in_word = _word_character_mask().take(code_points)
    return np.where(in_word, code_points, np.uint32(_SPACE))[
        in_word | np.append(True, in_word[:-1])
    ]


def _hash_subwords(code_points: np.ndarray) -> np.ndarray:
    """Return the hash buckets of the character n-grams (n >= 2) that start within the first block."""
    hashes = code_points * _HASH_MULTIPLIER
    ngram_hashes = []
    for offset in range(1, _MAX_SUBWORD_CHARS):
        hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
        ngram_hashes.append(hashes[:_BLOCK_CHARS])
    return (np.concatenate(ngram_hashes) >> (32 - _BUCKET_BITS)).astype(np.intp)


def _split_passages(
    code_points: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    start = 0
    while start < len(code_points) - 1:
        length = int(np.exp(rng.uniform(*np.log(_PASSAGE_CHARS))))
        yield code_points[start : start + length + 1]
        start += length


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _train_sgd(
    languages: tuple[str, ...],
    passages: list[tuple[np.ndarray, int]],
    epochs: int,
    rng: np.random.Generator,
) -> LanguageModel:
    """Minimise cross-entropy by SGD, one passage per step, with a learning rate that decays linearly to zero."""
    embeddings = np.zeros((BUCKETS, EMBEDDING_DIM), np.float32)
    seen = np.zeros(BUCKETS, bool)
    weights = rng.normal(size=(EMBEDDING_DIM, len(languages))).astype(np.float32)
    epochs = max(epochs, _MIN_TRAINING_STEPS // max(len(passages), 1))
    order = np.concatenate([rng.permutation(len(passages)) for _ in range(epochs)])
    for step, index in enumerate(order.tolist()):
        code_points, language_id = passages[index]
        buckets, counts = np.unique(_hash_subwords(code_points), return_counts=True)
        frequencies = (counts / counts.sum()).astype(np.float32)
        bucket_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ bucket_embeddings
        error = _softmax(mean_embedding @ weights)
        error[language_id] -= 1
        error *= _LEARNING_RATE * (1 - step / len(order))
        embeddings[buckets] = bucket_embeddings - np.outer(frequencies, weights @ error)
        weights -= np.outer(mean_embedding, error)
        seen[buckets] = True
    return LanguageModel(languages, embeddings, seen, weights)


def _calibrate(
    model: LanguageModel, passages: list[tuple[np.ndarray, int]]
) -> LanguageModel:
    """Tune the temperature for log loss and set ``min_familiarity`` to half the 1st percentile of subword coverage."""
    logits, coverage = map(
        np.array, zip(*(model.evidence(code_points) for code_points, _ in passages))
    )
    # Label smoothing keeps the temperature from collapsing when every passage is classified correctly.
    smoothing = 1 / (len(passages) + 2)
    targets = np.full(logits.shape, smoothing / len(model.languages))
    targets[np.arange(len(passages)), [language_id for _, language_id in passages]] += (
        1 - smoothing
    )

    def compute_loss(temperature: float) -> float:
        return -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()

    temperature = min(np.geomspace(0.1, 10, 81), key=compute_loss)
    return replace(
        model,
        temperature=float(temperature),
        min_familiarity=float(np.quantile(coverage, 0.01)) / 2,
    )

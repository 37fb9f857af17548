"""Heuristic quality rules, stored as per-document metrics and a failure bitmask.

Scanning the text is the expensive step, so it runs once. Policies and ablations are then evaluated
on the stored bitmask alone. Only built-in Spark functions are used.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barframe.llm.frames import coalesce_text, with_struct_fields

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS_PATTERN = r"[#*$%&|<>]+"
_BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
_ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"
_REPEAT_WINDOW = 3

# Each rule's failure condition, as a SQL predicate on the metrics. A rule's position determines its bit in
# persisted bitmasks, so new rules must be appended.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "mostly_capitals": "100 * n_capitals > 50 * n_letters",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "many_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
}
RULE_BITS = {rule: 1 << index for index, rule in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned filter policy that allows no ``required`` failures and up to ``tolerated`` ``advisory`` failures."""

    version: int
    required: tuple[str, ...]
    advisory: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        advisory_failures = F.bit_count(
            failure_bits.bitwiseAND(_rule_bitmask(self.advisory))
        )
        return (failure_bits.bitwiseAND(_rule_bitmask(self.required)) == 0) & (
            advisory_failures <= self.tolerated
        )


MINIMAL_POLICY = QualityPolicy(1, required=("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    2,
    required=(
        *MINIMAL_POLICY.required,
        "many_symbols",
        "few_letters",
        "mostly_capitals",
    ),
    advisory=("repeated_lines", "odd_word_length", "mostly_bullets", "many_ellipses"),
    tolerated=1,
)
POLICIES = (MINIMAL_POLICY, STANDARD_POLICY)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add every metric referenced by ``RULES``, plus ``failure_bits``. Drop the text before persisting the result.

    Words are delimited by ASCII whitespace. Lines are delimited by line feeds and must contain a word.
    ``word_chars`` counts code points in words, ``n_dup_lines`` counts duplicates of an earlier line, and
    ``n_repeat_words`` counts words covered by any trigram that occurs more than once.

    Null or empty text scores 0 on every metric and fails only ``too_short``. Text is never truncated.
    Every row gets its own result, including duplicates and rows without an id, and empty input gives empty
    output. Input columns that share a name with an output column are overwritten; all others pass through.
    """
    bits = (
        F.when(F.expr(RULES[rule]), bit).otherwise(0).cast("long")
        for rule, bit in RULE_BITS.items()
    )
    return with_struct_fields(docs, _text_metrics(coalesce_text())).withColumn(
        "failure_bits", reduce(operator.add, bits)
    )


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``failed_rules`` (comma-separated rule names) to the quality metrics."""
    bits = F.col("failure_bits")
    failed = F.concat_ws(
        ",",
        *(F.when(bits.bitwiseAND(bit) != 0, rule) for rule, bit in RULE_BITS.items())
    )
    result_columns = {
        "kept": policy.keeps(bits),
        "policy_version": F.lit(policy.version),
        "failed_rules": failed,
    }
    return metrics.withColumns(result_columns)


def compute_ablations(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Measure the effect of removing each rule from each policy, with one row per ``policy_version`` and ``rule``.

    ``n_kept`` documents pass the policy and ``n_failing`` fail the rule. Without the rule, ``n_regained``
    more documents would pass, totalling ``regained_words`` words. Empty input gives empty output.
    """
    bitmask_counts = metrics.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    bits = F.col("failure_bits")
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            policy.keeps(bits).alias("kept"),
            (bits.bitwiseAND(bit) != 0).alias("failing"),
            (policy.keeps(bits.bitwiseAND(~bit)) & ~policy.keeps(bits)).alias(
                "regained"
            ),
        )
        for policy in policies
        for rule, bit in RULE_BITS.items()
    ]

    def sum_if(value_col: str, condition_col: str) -> Column:
        return F.sum(F.col(value_col) * F.col(condition_col).cast("long"))

    return (
        bitmask_counts.select("docs", "words", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("docs", "kept").alias("n_kept"),
            sum_if("docs", "failing").alias("n_failing"),
            sum_if("docs", "regained").alias("n_regained"),
            sum_if("words", "regained").alias("regained_words"),
        )
    )


def _rule_bitmask(rules: Sequence[str]) -> int:
    return sum(RULE_BITS[rule] for rule in set(rules))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), body)[0]


def _text_metrics(text: Column) -> Column:
    def count_chars(pattern: str) -> Column:
        return F.length(F.array_join(F.regexp_extract_all(text, F.lit(pattern), 0), ""))

    def build_metrics(words: Column, lines: Column) -> Column:
        word_chars = F.length(F.array_join(words, ""))
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": count_chars(_SYMBOLS_PATTERN),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > _REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_letters": word_chars - count_chars(r"[^\p{L}\p{M}\s]+"),
            "n_capitals": count_chars(r"\p{Lu}+"),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_ELLIPSIS_LINE_PATTERN))
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return _let(
        all_words,
        lambda words: _let(all_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent, keeping this O(n log n)."""

    def ngram_at(start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(_REPEAT_WINDOW))
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_repeated(ngram: Column, index: Column) -> Column:
            prev_phrase, next_phrase = (
                F.get(ngrams, index + offset)["phrase"] for offset in (-1, 1)
            )
            return (ngram["phrase"] == prev_phrase) | (ngram["phrase"] == next_phrase)

        starts = F.filter(ngrams, is_repeated)["start"]
        positions = F.transform(
            starts,
            lambda start: F.array(
                *(start + offset for offset in range(_REPEAT_WINDOW))
            ),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    ngram_starts = F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW)
    return _let(F.sort_array(F.transform(ngram_starts, ngram_at)), count_covered_words)

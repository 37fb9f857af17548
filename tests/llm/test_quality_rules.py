"""Tests for quality metrics, filtering policies and rule ablations. The low-quality texts are synthetic."""

import random
import re

from barframe.llm import check_sql
from barframe.llm.quality_rules import (
    MINIMAL_POLICY,
    RULE_BITS,
    RULES,
    compute_ablations,
    apply_policy,
    compute_quality_metrics,
)
from barframe.llm.queries import quality_rule_ablations, quality_verdicts
from tests.comparison import assert_same_rows, run_sql
from tests.llm.samples import (
    LONG_TEXT,
    assert_preserves_edge_case_rows,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.samples import make_df, collect_sorted_tuples

CLEAN_TEXT = generate_text(120, 1)


def test_query_matches_reference_sql(spark, medium_data):
    assert_same_rows(
        quality_verdicts(spark, medium_data),
        run_sql(check_sql.QUALITY_VERDICTS, medium_data),
    )


def test_short_repetitive_and_special_character_texts_match_reference_sql(
    spark, tmp_path
):
    rng = random.Random(2)
    fragments = [
        "a ",
        "a ",
        "b\t",
        "A\n",
        "\n",
        "\r\n",
        "\x0b",
        "😀",
        " ",
        "#|<",
        "- ",
        "...\n",
        "\x1c",
    ]
    texts = [
        None,
        "",
        "a a a",
        "a a a a",
        *("".join(rng.choices(fragments, k=length)) for length in range(150)),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        quality_verdicts(spark, str(tmp_path)),
        run_sql(check_sql.QUALITY_VERDICTS, str(tmp_path)),
    )


def test_each_rule_flags_only_its_target_text(spark):
    failing_text_by_rule = {
        "too_short": generate_text(49, 1),
        "repeated_phrases": generate_text(30, 1).replace("\n", " ") * 3,
        "many_symbols": CLEAN_TEXT.replace(" ", "# "),
        "repeated_lines": CLEAN_TEXT
        + "".join(f"\nmenu\n{generate_text(1, seed)}" for seed in range(20)),
        "odd_word_length": " ".join(word * 4 for word in CLEAN_TEXT.split()),
        "few_letters": CLEAN_TEXT.replace(" ", "12345 "),
        "mostly_capitals": CLEAN_TEXT.upper(),
        "mostly_bullets": "- " + CLEAN_TEXT.replace("\n", "\n- "),
        "many_ellipses": CLEAN_TEXT.replace("\n", "...\n"),
    }
    assert list(failing_text_by_rule) == list(RULES)
    results = apply_policy(
        compute_quality_metrics(
            documents(spark, [*failing_text_by_rule.values(), CLEAN_TEXT])
        )
    )
    assert [
        failed_rules
        for _, failed_rules in collect_sorted_tuples(results, "doc_id", "failed_rules")
    ] == [*failing_text_by_rule, ""]


def test_policies_and_ablations_use_failure_bitmask_without_text(spark):
    failures = [
        (),
        ("many_symbols",),
        ("many_symbols",),
        ("too_short", "many_symbols"),
        ("repeated_lines", "many_ellipses"),
    ]
    rows = [
        (doc_id, 10, sum(map(RULE_BITS.get, failed_rules)))
        for doc_id, failed_rules in enumerate([*failures, ("many_ellipses",)])
    ]
    metrics = make_df(spark, "doc_id long, n_words long, failure_bits long", rows)
    assert collect_sorted_tuples(apply_policy(metrics).filter("kept"), "doc_id") == [
        (0,),
        (5,),
    ]
    assert collect_sorted_tuples(
        apply_policy(metrics, MINIMAL_POLICY).filter("NOT kept"), "doc_id"
    ) == [(3,)]
    assert collect_sorted_tuples(
        compute_ablations(metrics).filter("n_regained > 0")
    ) == [
        (1, "too_short", 5, 1, 1, 10),
        (2, "many_ellipses", 2, 2, 1, 10),
        (2, "many_symbols", 2, 3, 2, 20),
        (2, "repeated_lines", 2, 1, 1, 10),
    ]


def test_ablation_query_counts_match_reference_sql(spark, small_data):
    reference_rows = run_sql(check_sql.QUALITY_VERDICTS, small_data).to_pylist()
    expected = [
        (
            rule,
            sum(row["kept"] for row in reference_rows),
            sum(rule in row["failed_rules"] for row in reference_rows),
        )
        for rule in RULES
    ]
    standard_ablations = quality_rule_ablations(spark, small_data).filter(
        "policy_version = 2"
    )
    assert collect_sorted_tuples(
        standard_ablations, "rule", "n_kept", "n_failing"
    ) == sorted(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark, "n_words", "failure_bits", "kept")
    results = apply_policy(compute_quality_metrics(docs)).toArrow()
    assert_preserves_edge_case_rows(results)
    actual = collect_by_doc_id(results, "n_words", "failed_rules", "kept")
    assert actual[1] == actual[2] == actual[3] == (0, "too_short", False)
    assert actual[4] == (220_000, "", True)
    assert compute_ablations(compute_quality_metrics(docs.limit(0))).isEmpty()


def test_filtering_long_repeated_text_uses_no_shuffle_or_python_udf(spark, capsys):
    dropped = apply_policy(
        compute_quality_metrics(documents(spark, [f"{LONG_TEXT} {LONG_TEXT}"]))
    ).filter("NOT kept")
    assert collect_sorted_tuples(dropped, "n_repeat_words") == [(440_000,)]
    dropped.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)

"""Tests for near-duplicate detection against a brute-force reference, using synthetically edited duplicates."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barframe.llm import check_sql, frames, near_duplicates
from barframe.llm.components import connected_components
from barframe.llm.minhash import MinHash
from barframe.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from barframe.llm.queries import near_duplicate_components
from barframe.scratch import materialize
from tests.comparison import assert_same_rows, run_sql
from tests.llm.samples import (
    LONG_TEXT,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.samples import (
    make_df,
    max_output_rows,
    session_settings,
    collect_task_metrics,
    collect_sorted_tuples,
)

NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def shingles(text, size):
    words = text.lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts, size):
    sets = [shingles(text, size) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    return reference_connected_components(
        range(len(texts)),
        [
            (a, b)
            for a, b in pairs
            if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
        ],
    )


def test_query_matches_reference_sql(spark, medium_data):
    assert_same_rows(
        near_duplicate_components(spark, medium_data),
        run_sql(check_sql.NEAR_DUPLICATE_COMPONENTS, medium_data),
    )


@pytest.mark.parametrize(
    ("size", "block_weight", "broadcast_rows"), [(5, 200_000, 1_000), (2, 4_500, 0)]
)
def test_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, monkeypatch, size, block_weight, broadcast_rows
):
    length = 50 * size
    lightly_edited = [
        apply_random_edits(generate_text(length, 1), 1, seed) for seed in range(90)
    ]
    heavily_edited = [
        apply_random_edits(generate_text(length, 1), 3 + seed % 5, seed + 100)
        for seed in range(50)
    ]
    borderline = [
        apply_random_edits(generate_text(length, 2), 3 + seed % 2, seed)
        for seed in range(70)
    ]
    chain = [generate_text(length, 3)]
    for seed in range(25):
        chain.append(apply_random_edits(chain[-1], 4, seed))
    texts = [
        *lightly_edited,
        *heavily_edited,
        *borderline,
        *chain,
        *[generate_text(length, 4)] * 20,
        "Hi",
        "hi",
        "hi there",
        "hi hi",
    ]
    random.Random(0).shuffle(texts)

    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    actual = find_near_duplicates(
        documents(spark, texts), MinHash(shingle_words=size), block_weight
    )
    assert collect_by_doc_id(actual, "component_id") == brute_force_clusters(
        texts, size
    )


def make_templated_pages(count):
    """Return pages with 164 template words and 36 page-specific words, giving about 69% pairwise Jaccard similarity."""
    return [
        f"{generate_text(164, 0)} {generate_text(36, seed)}"
        for seed in range(1, count + 1)
    ]


def test_templated_page_clusters_match_brute_force(spark):
    pages = make_templated_pages(150)
    short_pages = [
        f"{generate_text(164, 0)} {generate_text(n_words, 1_000 + n_words)}"
        for n_words in (21, 22, 23, 24)
    ]
    hub_page = f"{generate_text(164, 9)} {generate_text(4, 10)}"
    spoke_pages = [
        f"{generate_text(164, 9)} {generate_text(36 + seed % 2, 2_000 + seed)}"
        for seed in range(150)
    ]
    texts = [
        *pages,
        *(apply_random_edits(page, 8, 1) for page in pages[::10]),
        *short_pages,
        *spoke_pages,
        hub_page,
    ]
    actual = find_near_duplicates(documents(spark, texts), MinHash(shingle_words=2))
    assert collect_by_doc_id(actual, "component_id") == brute_force_clusters(texts, 2)


def test_shuffle_size_scales_roughly_linearly_for_templated_pages(spark, tmp_path):
    def measure_shuffle_bytes(count):
        docs = documents(spark, make_templated_pages(count))
        tasks = collect_task_metrics(
            spark,
            tmp_path / str(count),
            lambda: find_near_duplicates(docs, MinHash(shingle_words=2)),
        )
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
        )

    assert measure_shuffle_bytes(4_000) < 4.5 * measure_shuffle_bytes(1_000)


def test_template_shingles_are_counted_without_joining_to_pages(spark, monkeypatch):
    def spy_join_lookup(*args):
        join_results.append(frames.join_lookup(*args))
        return join_results[-1]

    join_results, template = [], list(range(-50, 0))
    pages = [(doc_id, 51, doc_id, [*template, doc_id]) for doc_id in range(40)]
    cluster = [(doc_id, 52, 40, [*template, doc_id, 99]) for doc_id in (40, 41)]
    rows = [*pages, *cluster, (42, 50, 42, template), (43, 1, 43, [43])]
    shingle_sets = make_df(
        spark,
        "doc_id long, n_shingles long, component_id long, hashes array<long>",
        rows,
    )
    monkeypatch.setattr(near_duplicates, "join_lookup", spy_join_lookup)
    counts = near_duplicates._count_shared_shingles(shingle_sets, materialize)
    assert dict(collect_sorted_tuples(counts, "doc_id", "shared")) == dict.fromkeys(
        range(43), 50
    ) | {43: 0}
    assert [collect_sorted_tuples(df, "doc_id", "shingle") for df in join_results] == [
        [(40, 99), (41, 99)]
    ]


def test_template_shingles_are_not_exploded_per_page(spark, tmp_path):
    def check_shared_counts():
        counts = near_duplicates._count_shared_shingles(
            shingle_sets.repartition(4), materialize
        )
        assert dict(collect_sorted_tuples(counts, "doc_id", "shared")) == dict.fromkeys(
            range(1_000), 50
        )

    pages = [(doc_id, 51, doc_id, [*range(-50, 0), doc_id]) for doc_id in range(1_000)]
    shingle_sets = make_df(
        spark,
        "doc_id long, n_shingles long, component_id long, hashes array<long>",
        pages,
    )
    assert max_output_rows(spark, tmp_path / "log", check_shared_counts) <= 2 * len(
        pages
    )


def test_single_component_shingle_occurrences_are_exact_for_any_chunk_size(monkeypatch):
    def filter_single_component(occurrences):
        return {
            row
            for row in occurrences
            if all(other[1] == row[1] for other in occurrences if other[2] == row[2])
        }

    rng = random.Random(0)
    hashes = [
        [-1, -2 - doc_id // 3, *rng.sample(range(150), doc_id % 7)]
        for doc_id in range(60)
    ]
    shingle_sets = pa.record_batch(
        {"doc_id": range(60), "component_id": np.arange(60) // 3, "hashes": hashes}
    )
    expected = filter_single_component(
        [
            (doc_id, doc_id // 3, shingle)
            for doc_id, doc_hashes in enumerate(hashes)
            for shingle in doc_hashes
        ]
    )
    for chunk_shingles in (1, 40, 1_000):
        monkeypatch.setattr(near_duplicates, "_CHUNK_SHINGLES", chunk_shingles)
        batches = near_duplicates._emit_shingle_occurrences(
            [shingle_sets[:0], shingle_sets[:25], shingle_sets[25:]]
        )
        assert (
            filter_single_component(
                [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
            )
            == expected
        )


def test_eighty_percent_similarity_threshold_is_inclusive(spark):
    words = generate_text(300, 5).split()
    texts = [
        " ".join(part)
        for part in (words[:101], words[:81], words[150:251], words[150:230])
    ]
    actual = find_near_duplicates(documents(spark, texts), MinHash(shingle_words=2))
    assert collect_sorted_tuples(actual) == [
        (0, 100, 0, True),
        (1, 80, 0, False),
        (2, 100, 2, True),
        (3, 79, 3, True),
    ]


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize(("own", "shared"), [(1, 8), (50, 400), (100, 100), (100, 0)])
def test_corrected_jaccard_estimate_is_unbiased(bits, own, shared):
    minhash = MinHash(shingle_words=1, bits=bits)
    estimates = []
    for trial in range(40):
        words = [f"w{trial}.{i}" for i in range(2 * own + shared)]
        signatures = minhash.sketch(
            pa.array([" ".join(words[:-own]), " ".join(words[own:])])
        )[3].to_pylist()
        estimates.append(minhash.estimate(*np.array(signatures)))
        assert len(signatures[0]) == 6 * bits
    assert np.mean(estimates) == pytest.approx(shared / (2 * own + shared), abs=0.025)
    assert np.std(estimates) < 0.07


def test_hot_bucket_block_pairs_are_small_and_cover_all_cross_component_pairs(spark):
    component_by_doc = {
        doc_id: doc_id if doc_id % 10 == 0 else 1 for doc_id in range(400)
    }
    rows = [
        (doc_id, 7, 1, component_id)
        for doc_id, component_id in component_by_doc.items()
    ]
    members = make_df(
        spark, "doc_id long, bucket long, n_shingles long, component_id long", rows
    )
    block_pairs = (
        near_duplicates._build_block_pairs(members, 12_000, materialize)
        .groupBy("group")
        .agg(F.collect_list("doc_id"))
    )
    groups = [sorted(ids) for _, ids in block_pairs.collect()]
    covered_pairs = {pair for ids in groups for pair in combinations(ids, 2)}
    assert max(map(len, groups)) < 70
    assert all(
        (a, b) in covered_pairs
        for a, b in combinations(component_by_doc, 2)
        if component_by_doc[a] != component_by_doc[b]
    )
    assert len(covered_pairs) < 400 * 399 / 2 / 3


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    path = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((node, node + 1) for node in range(400, 600)),
        *((5000, node) for node in range(700, 1500)),
    ]
    with session_settings(spark, NO_COALESCE_CONF):
        roots = connected_components(
            make_df(spark, "one long, other long", edges).repartition(8), materialize
        )
    assert dict(collect_sorted_tuples(roots)) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, "kept", "component_id", "n_shingles")
    duplicates = [
        (8, LONG_TEXT + " end"),
        (9, generate_text(60, 3)),
        (10, ""),
        (11, generate_text(60, 4)),
    ]
    docs = docs.unionByName(
        make_df(spark, "doc_id long, text string", duplicates), allowMissingColumns=True
    )
    assert collect_sorted_tuples(find_near_duplicates(docs)) == [
        (None, 0, None, True),
        (None, 56, None, True),
        *((doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)),
        (4, 219_996, 4, True),
        *((doc_id, 56, doc_id, True) for doc_id in (5, 5, 6, 6)),
        (7, 1, 7, True),
        (8, 219_997, 4, False),
        (9, 56, 6, False),
        (10, 0, 10, True),
        (11, 56, 11, True),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_tuples(deduplicated, "doc_id", "kept") == [
        *((doc_id, "mine") for doc_id in (None, None, *range(1, 8))),
        (10, None),
        (11, None),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()

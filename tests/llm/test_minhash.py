"""Tests for near-duplicate detection and its underlying graph algorithms."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipledger.llm import spanning
from clipledger.llm.components import connected_components
from clipledger.llm.minhash import NearDedup
from clipledger.llm.prefixes import build_prefix_filter_groups
from clipledger.llm.spanning import SpanningForestBuilder
from tests.helpers import assert_same_rows, to_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    make_df,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)


def numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def assert_matches_brute_force(spark, texts, dedup):
    rows = list(
        zip(random.Random(0).sample(range(10**6), len(texts)), texts, strict=True)
    )
    assert_same_rows(
        dedup.mark(make_df(spark, rows)),
        brute_force.find_near_duplicates(rows, dedup.percent),
    )


def test_connected_components_handles_paths_stars_and_degenerate_edges(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *pairwise(path),
        *((700, leaf) for leaf in range(100, 900)),
        (1000, 1000),
        (1002, 1001),
        (1001, 1002),
    ]
    roots = brute_force.component_minima(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        spark.createDataFrame([*edges, (None, 3)], "a long, b long")
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_tiled_comparison_finds_same_components_as_all_pairs(spark):
    def build_matcher(payloads):
        coordinates = np.array(list(map(int, payloads)))
        return (
            lambda index, candidates: abs(coordinates[candidates] - coordinates[index])
            <= 2
        )

    positions = dict(enumerate(random.Random(0).sample(range(400), 160)))
    members = [(0 if node < 120 else node % 7, node, 1) for node in positions] + [
        (9, 3, 1)
    ]
    payloads_df = spark.createDataFrame(
        [(node, b"%d" % positions[node]) for node in positions],
        "node int, payload binary",
    )
    edges_df = SpanningForestBuilder(build_matcher, 8).links(
        spark.createDataFrame(members, "group long, node int, size int"), payloads_df
    )
    candidate_pairs = (
        (a[1], b[1]) for a, b in combinations(members, 2) if a[0] == b[0]
    )
    matching_pairs = (
        (a, b) for a, b in candidate_pairs if abs(positions[a] - positions[b]) <= 2
    )
    assert brute_force.component_minima(
        positions, to_tuples(edges_df)
    ) == brute_force.component_minima(positions, matching_pairs)


def test_handles_threshold_boundary_transitive_matches_casing_and_edge_cases(spark):
    at_threshold = [numbered_words("a", 0, 104), numbered_words("a", 0, 89)]
    below_threshold = [numbered_words("b", 0, 104), numbered_words("b", 0, 88)]
    transitive_chain = [
        numbered_words("c", start, start + 104) for start in range(0, 48, 6)
    ]
    short_texts = [
        "One two",
        "ONE\ttwo ",
        "one two three",
        "Été",
        "été",
        "p q r s t",
        "p q r s",
    ]
    texts = [
        *at_threshold,
        *below_threshold,
        *transitive_chain,
        *short_texts,
        *edge_case_texts() * 2,
    ]
    assert_matches_brute_force(spark, texts, NearDedup(percent=85))


def test_large_clusters_match_brute_force(spark, many_partitions):
    dense_cluster_text = generate_text("tight", 200)
    sparse_cluster_text = generate_text("loose", 120)
    template = generate_text("template", 100)
    texts = [
        *[dense_cluster_text] * 150,
        *(apply_random_edits(dense_cluster_text, seed, 1) for seed in range(100)),
        *(
            apply_random_edits(sparse_cluster_text, seed, 1 + seed % 2)
            for seed in range(100)
        ),
        *(
            f"{template} {generate_text(seed // 2, 9 + seed // 2 % 9)} end{seed}"
            for seed in range(100)
        ),
    ]
    assert_matches_brute_force(spark, texts, NearDedup(percent=85, tile_members=16))


def test_similar_sets_always_share_a_prefix_filter_group(spark):
    rng = random.Random(0)
    sets = {node: set(rng.sample(range(14), rng.randint(1, 12))) for node in range(150)}
    sets_df = spark.createDataFrame(
        [(node, list(elements)) for node, elements in sets.items()],
        ["node", "elements"],
    )
    groups_by_node = {node: set() for node in sets}
    for group, node in to_tuples(build_prefix_filter_groups(sets_df, 75)):
        groups_by_node[node].add(group)
    similar_pairs = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 100 and all(
        groups_by_node[a] & groups_by_node[b] for a, b in similar_pairs
    )


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    recorded_visits = []
    original_fn = spanning._visiting_seats
    monkeypatch.setattr(
        spanning,
        "_visiting_seats",
        lambda *args: recorded_visits.extend(to_tuples(args[-1])) or original_fn(*args),
    )
    texts = [
        f"{generate_text('template', 100)} {numbered_words(f'own{page}-', 0, 14)}"
        for page in range(600)
    ]
    texts += [f"{text} again" for text in texts[:60]]
    assert_matches_brute_force(spark, texts, NearDedup(percent=85, tile_members=4))
    assert all(
        count <= SpanningForestBuilder.most_visits for *_, count in recorded_visits
    )


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text_a, text_b, text_c = (generate_text(seed, 200) for seed in range(3))
    rows = [
        (2, text_a),
        (2, text_a),
        (2, text_b),
        (None, apply_random_edits(text_a, 0, 1)),
        (3, text_b),
        (None, text_c),
    ]
    docs_df = with_conflicting_columns(make_df(spark, [*rows, (4, ""), (5, "")]))
    expected = [(2, 2, True)] * 3 + [
        (None, 2, False),
        (3, 2, False),
        (None, None, True),
        (4, 4, True),
        (5, 5, True),
    ]
    assert_same_rows(NearDedup().mark(docs_df).drop("n_shingles"), expected)
    is_duplicate = F.col("doc_id").eqNullSafe(3) | (F.col("text") == rows[3][1])
    assert_same_rows(
        NearDedup().drop(docs_df), docs_df.filter(~is_duplicate).distinct()
    )


def test_empty_table(spark):
    assert NearDedup().drop(make_df(spark, [])).count() == 0


def test_signatures_estimate_jaccard_similarity():
    dedup = NearDedup()
    pairs = (
        (numbered_words(f"w{n}-", 0, 104), numbered_words(f"w{n}-", 0, 84))
        for n in range(200)
    )
    signatures = np.array(
        [[list(dedup._sketch(text.encode())[2]) for text in pair] for pair in pairs]
    )
    match_counts = (signatures[:, 0] == signatures[:, 1]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(
        0.8 * 256, abs=2
    ) and match_counts.std() == pytest.approx(6.4, abs=1)
    assert match_counts.min() >= dedup.least_agreement


def test_rejects_too_few_hashes():
    with pytest.raises(ValueError, match="enough hashes"):
        NearDedup(hashes=4)

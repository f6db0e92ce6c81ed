"""Tests for substring deduplication."""

import random

import pytest

from clipledger.llm.substrings import SubstringDedup, _range_widths
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    make_df,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)


def assert_matches_brute_force(spark, rows, dedup):
    deduped_df = dedup.cut(make_df(spark, rows)).select(
        "doc_id", "n_words", "n_removed", "kept_text"
    )
    assert_same_rows(deduped_df, brute_force.remove_duplicate_spans(rows, dedup.width))


def test_overlapping_and_adjacent_windows_merge_into_maximal_spans(spark):
    rows = [
        (1, "a b c d x e f g"),
        (2, "a b\nc d e f g own words A b c e f g"),
        (3, "own words A"),
    ]
    results_by_id = {
        row.doc_id: row
        for row in SubstringDedup(width=3).cut(make_df(spark, rows)).collect()
    }
    assert [
        list(map(tuple, results_by_id[doc_id].removed_spans)) for doc_id in (1, 2, 3)
    ] == [[], [(0, 7), (12, 15)], [(0, 3)]]
    assert [results_by_id[doc_id].kept_text for doc_id in (1, 2, 3)] == [
        "a b c d x e f g",
        "own words A b c",
        "",
    ]


def test_default_minimum_match_length_is_thirteen_words(spark):
    words = [f"w{i}" for i in range(13)]
    rows = [
        (-4, " ".join(words)),
        (0, " ".join([*words[:12], "x"])),
        (2**62, " ".join(["x", *words])),
    ]
    deduped_df = (
        SubstringDedup().cut(make_df(spark, rows)).select("doc_id", "n_removed")
    )
    assert_same_rows(deduped_df, [(-4, 0), (0, 0), (2**62, 13)])


@pytest.mark.parametrize("block_windows", [40, 10**6])
def test_removes_dense_duplicates_across_blocks_and_buckets(
    spark, many_partitions, block_windows
):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("abcde", k=rng.randint(0, 40))))
        for doc_id in rng.sample(range(999), 150)
    ]
    assert_matches_brute_force(
        spark,
        rows,
        SubstringDedup(width=5, bucket_bytes=300, block_windows=block_windows),
    )


@pytest.mark.parametrize("fan_out", [3, 8])
def test_multi_pass_partitioning_preserves_all_windows(spark, many_partitions, fan_out):
    rng = random.Random(2)
    rows = [
        (rng.randrange(99), " ".join(rng.choices("abcde", k=rng.randint(0, 40))))
        for _ in range(150)
    ]
    assert_matches_brute_force(
        spark,
        rows,
        SubstringDedup(width=5, bucket_bytes=150, block_windows=60, fan_out=fan_out),
    )


def test_partitioning_passes_respect_max_fan_out():
    bucket_counts = (1, 2**14, 2**14 + 1, 25_000_000, 2**30)
    assert [_range_widths(num_buckets, 2**14) for num_buckets in bucket_counts] == [
        [1],
        [1],
        [129, 1],
        [5000, 1],
        [2**20, 2**10, 1],
    ]


def test_deduplicates_passage_shared_by_many_documents(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 20)} {generate_text('shared', 60)} {generate_text(-doc_id - 0.5, 5)}",
        )
        for doc_id in range(600)
    ]
    assert_matches_brute_force(spark, rows, SubstringDedup(block_windows=2000))


def test_handles_edge_case_texts_and_null_or_duplicate_ids(spark):
    text_a = generate_text(1, 30)
    text_b = generate_text(2, 30)
    rows = [
        (None, text_a),
        (50, text_a),
        (50, text_a),
        (51, text_a),
        (51, text_b),
        (52, text_b),
        *[(53, text_a)] * 300,
    ]
    assert_matches_brute_force(
        spark, [*rows, *enumerate(edge_case_texts() * 2)], SubstringDedup()
    )


def test_preserves_extra_columns_and_overwrites_conflicting_output_columns(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, [(1, "a b c"), (2, "a b c d")]), "n_words"
    )
    deduped_df = SubstringDedup(width=3).cut(docs_df)
    assert get_executed_plan(deduped_df).count("ArrowEvalPython") == 1
    assert_same_rows(
        deduped_df.drop("n_words", "n_removed", "removed_spans", "kept_text"),
        docs_df.drop("n_words"),
    )
    assert_same_rows(
        deduped_df.select("n_words", "kept_text"), [(3, "a b c"), (4, "d")]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_input_with_no_complete_windows(spark, rows):
    assert_matches_brute_force(spark, rows, SubstringDedup())

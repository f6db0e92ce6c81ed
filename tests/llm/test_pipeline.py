"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from clipledger.llm.scratch import materialize
from tests.helpers import to_tuples
from tests.llm.corpus import (
    make_df,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
    split_words,
    write_tables,
)

CLEAN = range(200)
RUDE = range(200, 240)
ODD = range(300, 300 + len(edge_case_texts()))


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return each stage's output for a corpus with injected defects. The toxic words are synthetic."""
    rows = [
        (doc_id, generate_text(doc_id, 200), "en", ("a", "b", None)[doc_id % 3])
        for doc_id in CLEAN
    ]
    rows += [
        (doc_id, f"{generate_text(doc_id, 200)} blorf twerp", None, "a")
        for doc_id in RUDE
    ]
    rows += [
        *zip(ODD, edge_case_texts(), strict=True),
        rows[0],
        (None, generate_text("unnamed", 50)),
        (None, rows[1][1]),
    ]
    rows += [
        (400, rows[2][1].replace(" ", "\n ")),
        (401, rows[3][1].upper()),
        (402, f"{rows[4][1]} and more"),
    ]
    labels = [(doc_id, 1, int(doc_id in RUDE)) for doc_id in (*CLEAN[::2], *RUDE[::2])]
    data_dir = write_tables(tmp_path_factory.mktemp("planted"), labels=labels)
    stage_outputs = {
        "input": with_conflicting_columns(make_df(spark, rows), "score", "token_ids")
    }
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = materialize(
            stage(spark, [*stage_outputs.values()][-1], data_dir), name
        )
    return stage_outputs


def ids(docs_df):
    return Counter(doc_id for (doc_id,) in to_tuples(docs_df.select("doc_id")))


def test_each_filter_drops_only_expected_rows(results):
    assert ids(results["input"]) - ids(results["toxicity"]) == Counter(RUDE)
    assert ids(results["toxicity"]) - ids(results["exact_dedup"]) == Counter(
        [0, None, 400, ODD[1]]
    )
    assert ids(results["exact_dedup"]) - ids(results["near_dedup"]) == Counter(
        [401, 402]
    )


def test_source_mix_matches_target_weights(results):
    total_words = sum(
        len(split_words(text))
        for (text,) in to_tuples(results["near_dedup"].select("text"))
    )
    words_by_source = Counter()
    for source, text in to_tuples(results["source_mix"].select("source", "text")):
        words_by_source[source] += len(split_words(text))
    assert (words_by_source["a"], words_by_source["b"]) == pytest.approx(
        (total_words / 6, total_words / 3), abs=100
    )


def test_schema_is_preserved_and_all_mixed_rows_are_encoded(results):
    *stage_dfs, encoded_df = results.values()
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    assert ids(encoded_df.filter("parity AND round_trip")) == ids(results["source_mix"])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "n_tokens",
        "parity",
        "round_trip",
    ]
    assert result_df.collect() == []

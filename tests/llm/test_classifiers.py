"""Tests for the toxicity, compression and language classifiers, evaluated on held-out texts."""

import random

import numpy as np
import pytest

from clipledger.llm.compression import CompressionModel
from clipledger.llm.language import LanguageModel
from clipledger.llm.minhash import NearDedup
from clipledger.llm.text import ngram_hashes
from clipledger.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    SYLLABLES,
    evaluate_column,
    make_df,
    generate_quality_samples,
    generate_low_quality_text,
    make_labelled_df,
    edge_case_texts,
    generate_text,
)

# These toxic words and languages are synthetic test data.
TOXIC_WORDS = ("blorf", "snark", "grub", "twerp")
LANGUAGES = {
    "ka": SYLLABLES,
    "sch": ("sch", "ün", "ber", "ka", "tz", "ei"),
    "да": ("да", "ни", "ско", "ж", "ой"),
}


def generate_toxic_text(seed, length=80):
    rng = random.Random(seed)
    words = generate_text(seed, length).split()
    for toxic_word in rng.sample(TOXIC_WORDS, 2):
        words.insert(
            rng.randrange(length), rng.choice((toxic_word, f"{toxic_word.upper()}!"))
        )
    return " ".join(words)


def generate_toxicity_samples(seeds):
    return [
        (
            (generate_text(seed, 20 + seed % 200), 0)
            if seed % 6
            else (generate_toxic_text(seed, 20 + seed % 200), 1)
        )
        for seed in seeds
    ]


def generate_language_samples(seeds):
    return [
        (generate_text(seed, 5 + seed % 60, syllables), lang)
        for seed in seeds
        for lang, syllables in LANGUAGES.items()
    ]


@pytest.fixture(scope="module")
def toxicity(spark):
    return ToxicityModel.fit(
        make_labelled_df(
            spark,
            [
                *generate_toxicity_samples(range(400)),
                *((text, 0) for text in edge_case_texts()),
            ],
        )
    )


@pytest.fixture(scope="module")
def compression(spark):
    return CompressionModel.fit(
        make_labelled_df(
            spark,
            [*generate_quality_samples(range(600)), (None, 0), ("", 1), ("x", None)],
        )
    )


@pytest.fixture(scope="module")
def language(spark):
    rows = [
        *generate_language_samples(range(100)),
        (None, "ka"),
        ("123", "digits"),
        ("unlabelled", None),
    ]
    return LanguageModel.fit(
        make_labelled_df(spark, rows, "string"), steps_per_language=2000
    )


def test_toxicity_classifies_held_out_texts(spark, toxicity):
    texts, labels = zip(*generate_toxicity_samples(range(400, 700)), strict=True)
    assert [
        score >= 0.7 for score in evaluate_column(spark, toxicity.score(), texts)
    ] == list(labels)


def test_toxicity_does_not_truncate_long_texts(spark, toxicity):
    long_text = generate_text("long", 30_000)
    clean_score, toxic_score, null_score, empty_score = evaluate_column(
        spark,
        toxicity.score(),
        [long_text, f"{long_text} {' '.join(TOXIC_WORDS)}", None, ""],
    )
    assert clean_score < 0.1 and toxic_score > 0.7 and null_score == empty_score < 0.1


def test_toxic_ngrams_have_high_log_count_ratios(toxicity):
    ratios = dict(zip(toxicity.features.ngrams, toxicity.features.ratios, strict=True))
    (neutral_ngram,) = next(ngram_hashes("lor", range(3, 4)))
    for ngram in next(ngram_hashes(" blorf ", range(3, 7))):
        assert ngram not in ratios if ngram == neutral_ngram else ratios[ngram] > 4


def test_toxicity_fit_is_invariant_to_partitioning_and_duplicate_rows(spark, toxicity):
    rows = [
        *generate_toxicity_samples(range(400)),
        *((text, 0) for text in edge_case_texts()),
    ]
    refitted_model = ToxicityModel.fit(
        make_labelled_df(spark, rows[::-1] * 2, partitions=7)
    )
    assert refitted_model.coefficients.tolist() == toxicity.coefficients.tolist()


def test_toxicity_keeps_all_discriminative_ngrams(spark):
    # Generate a large vocabulary of synthetic toxic words.
    rng = random.Random(0)
    toxic_words = [
        "".join(rng.choices("бвгджзклмнпрстфхцчшщ", k=8)) for _ in range(150)
    ]
    toxic_rows = [
        (f"{generate_text(-seed, 30)} {' '.join(rng.sample(toxic_words, 25))}", 1)
        for seed in range(1, 200)
    ]
    model = ToxicityModel.fit(
        make_labelled_df(
            spark,
            [*toxic_rows, *((generate_text(seed, 100), 0) for seed in range(500))],
        )
    )
    toxic_ngrams = {
        ngram for word in toxic_words for ngram in next(ngram_hashes(word, range(3, 7)))
    }
    assert len(toxic_ngrams) > 2500 and toxic_ngrams <= set(model.features.ngrams)


def test_toxicity_fit_counts_large_near_duplicate_cluster_once(spark):
    # The low-resource language, its toxic word and the duplicated text are synthetic.
    def generate_low_resource_sample(seed):
        return generate_text(seed, 40, LANGUAGES["да"]) + " хрюмз" * (
            seed % 5 == 0
        ), int(seed % 5 == 0)

    duplicated_text = (
        f"{generate_text('copied', 400, tuple('bcfhjqwxy'))} {' '.join(TOXIC_WORDS)}"
    )
    rows = [
        *generate_toxicity_samples(range(400)),
        *map(generate_low_resource_sample, range(60)),
    ]
    rows += [(f"{duplicated_text} {i}", 1) for i in range(2000)]
    model = ToxicityModel.fit(make_labelled_df(spark, rows), max_examples=1000)
    texts, labels = zip(
        *map(generate_low_resource_sample, range(60, 160)),
        *generate_toxicity_samples(range(400, 500)),
        strict=True,
    )
    assert [
        score >= 0.7
        for score in evaluate_column(spark, model.score(), [*texts, duplicated_text])
    ] == [*labels, 1]
    assert not np.isin(
        next(ngram_hashes(duplicated_text[:500], range(3, 7))), model.features.ngrams
    ).any()


def test_thin_deduplicates_per_label_and_keeps_distinct_texts(spark):
    duplicated_text = generate_text("copied", 200)
    footer = generate_text("footer", 40)
    distinct_rows = [
        (f"{generate_text(seed, 40)} {footer}", seed % 2) for seed in range(200)
    ]
    near_duplicates = [(f"{duplicated_text} {i}", i % 2) for i in range(300)]
    deduped_rows = list(
        map(
            tuple,
            NearDedup()
            .thin(
                make_labelled_df(spark, distinct_rows + near_duplicates), within="label"
            )
            .collect(),
        )
    )
    assert set(distinct_rows) <= set(deduped_rows) and sorted(
        row[1] for row in deduped_rows if row not in distinct_rows
    ) == [0, 1]


def test_compression_scores_are_accurate_and_calibrated_on_held_out_texts(
    spark, compression
):
    texts, labels = zip(*generate_quality_samples(range(600, 900)), strict=True)
    scores = np.array(evaluate_column(spark, compression.score(), texts))
    assert np.mean(
        (scores >= 0.3) == labels
    ) >= 0.97 and scores.mean() == pytest.approx(np.mean(labels), abs=0.03)


def test_compression_does_not_truncate_long_texts(spark, compression):
    texts = [
        generate_text("long", 30_000),
        f"{generate_text('start', 1000)} {generate_low_quality_text(1, 30_000)}",
        None,
        "",
    ]
    high_quality_score, low_quality_score, null_score, empty_score = evaluate_column(
        spark, compression.score(), texts
    )
    assert (
        high_quality_score > 0.9
        and low_quality_score < 0.3
        and null_score == empty_score == 0
    )


@pytest.mark.parametrize("name", ["toxicity", "compression"])
def test_edge_case_scores_are_deterministic_probabilities(spark, request, name):
    model = request.getfixturevalue(name)
    scores = evaluate_column(spark, model.score(), edge_case_texts() * 2)
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores == scores[: len(edge_case_texts())] * 2
    )
    assert make_df(spark, []).select(model.score()).collect() == []


@pytest.mark.parametrize("kind", [ToxicityModel, CompressionModel])
def test_fit_handles_empty_or_single_class_input(spark, kind):
    assert evaluate_column(
        spark, kind.fit(make_labelled_df(spark, [])).score(), ["any text"]
    ) == [0.5]
    negatives_df = make_labelled_df(
        spark, [(generate_text(seed, 30), 0) for seed in range(20)]
    )
    assert evaluate_column(spark, kind.fit(negatives_df).score(), ["any text"])[0] < 0.1


def test_compression_builds_dictionaries_from_very_short_texts(spark):
    model = CompressionModel.fit(
        make_labelled_df(spark, [(chr(65 + i), i % 2) for i in range(40)])
    )
    assert 0 < evaluate_column(spark, model.score(), ["A"])[0] < 1


def test_detects_language_of_held_out_texts(spark, language):
    texts, labels = zip(*generate_language_samples(range(100, 200)), strict=True)
    predictions = evaluate_column(spark, language.predict(), texts)
    assert [prediction.lang for prediction in predictions] == list(labels)
    assert np.mean([prediction.rejected for prediction in predictions]) < 0.02


def test_language_detection_uses_full_text(spark, language):
    text = f"{generate_text(0, 15_000)} {generate_text(1, 40_000, LANGUAGES['sch'])}"
    assert evaluate_column(spark, language.predict(), [text])[0].lang == "sch"


def test_unknown_scripts_are_rejected_and_texts_without_letters_are_undetermined(
    spark, language
):
    unknown_script_prediction, *predictions = evaluate_column(
        spark, language.predict(), ["これは日本語の文章です", *edge_case_texts() * 2]
    )
    assert (
        unknown_script_prediction.lang in LANGUAGES
        and unknown_script_prediction.rejected
    )
    assert predictions == predictions[: len(edge_case_texts())] * 2 and all(
        0 <= prediction.score <= 1 for prediction in predictions
    )
    for text, prediction in zip(edge_case_texts(), predictions, strict=False):
        assert (prediction == ("und", 0, True)) == (
            not any(map(str.isalpha, text or ""))
        )
    assert make_df(spark, []).select(language.predict()).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0, True)), ([("a", "xx")], ("xx", 1, False))]
)
def test_language_fit_handles_empty_or_single_row_input(spark, rows, expected):
    model = LanguageModel.fit(
        make_labelled_df(spark, rows, "string"), steps_per_language=10
    )
    assert evaluate_column(spark, model.predict(), ["any text"]) == [expected]

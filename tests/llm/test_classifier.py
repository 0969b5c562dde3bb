"""Tests for the subword classifier."""

from __future__ import annotations

import copy
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from ledgerloom.llm import classifier, queries
from ledgerloom.llm.classifier import Classifier, Features, TrainingConfig, fit
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    documents,
    measure_peak_memory_mb,
    reference_words,
    random_text,
    stored,
    table,
)

SMALL_FEATURES = Features(bits=12)
SUFFIXES = ("ung", "ción", "eaux")


def make_labels_df(spark, rows):
    return table(spark, "doc_id BIGINT, label INT", rows)


def text_with_suffix(seed):
    return random_text(seed, 8).replace(" ", f"{SUFFIXES[seed % 3]} ")


@pytest.fixture(scope="module")
def examples(spark):
    docs = documents(
        spark,
        [
            (0, text_with_suffix(0)),
            (None, "x"),
            *((i, text_with_suffix(i)) for i in range(60)),
        ],
    )
    edge_case_labels = [(1, None), (2, 7), (None, 1), (999, 1), (3, 0)]
    return with_conflicting_columns(docs, "label"), make_labels_df(
        spark, [*edge_case_labels, *((i, i % 3) for i in range(60))]
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit(*examples, TrainingConfig(classes=3), SMALL_FEATURES)


def test_query_predicts_held_out_labels(spark, sample_dir):
    rows = collect_by_id(queries.quality_scores(spark, sample_dir))

    assert rows.keys() == {doc["doc_id"] for doc in stored(sample_dir, "documents")}
    for doc_id, row in rows.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    for quality in (0, 1):
        class_rows = [
            rows[label["doc_id"]]
            for label in stored(sample_dir, "labels")
            if label["quality"] == quality
        ]
        assert (
            np.mean(
                [row["predicted"] == quality for row in class_rows if row["held_out"]]
            )
            >= 0.9
        )


def test_subword_features_generalize_to_unseen_words(spark, model):
    rows = collect_by_id(
        model.score(
            documents(spark, [(i, text_with_suffix(i)) for i in range(100, 160)])
        )
    )

    assert all(
        np.argmax(row["probabilities"]) == doc_id % 3 for doc_id, row in rows.items()
    )


def plain_hash(values):
    """Hash a sequence of integers with SplitMix64, seeded with its length."""
    state = len(values)
    for value in values:
        state = (state + value) % 2**64
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            state = (state ^ state >> shift) * factor % 2**64
    return state


def reference_feature_indices(text):
    """Return the embedding index for each occurrence of a word, word bigram or character n-gram in `text`."""
    words = [
        "" if word == prev_word else word
        for prev_word, word in pairwise([None, *reference_words(text)])
    ]
    hashes = [xxhash.xxh3_64_intdigest(word) for word in words]
    padded_words = [[*map(ord, f"<{word}>")] for word in words]
    ngrams = [
        word[i : i + width]
        for word in padded_words
        for width in (2, 3, 4)
        for i in range(len(word) - width + 1)
    ]
    return [
        value >> (64 - SMALL_FEATURES.bits)
        for value in (*hashes, *map(plain_hash, (*pairwise(hashes), *ngrams)))
    ]


def reference_probabilities(model, indices):
    exp_logits = np.exp(
        model.output
        @ (model.embeddings[indices].sum(axis=0, dtype=float) / max(len(indices), 1))
        + model.bias
    )
    return exp_logits / exp_logits.sum()


@pytest.mark.parametrize("slice_characters", [3, 1 << 16])
def test_features_are_words_bigrams_and_character_ngrams(monkeypatch, slice_characters):
    monkeypatch.setattr(classifier, "SLICE_CHARACTERS", slice_characters)
    texts = [*EDGE_CASE_TEXTS[1:-1], "so so so far so", random_text(1, 50, 9)]

    for text, (indices, weights) in zip(
        texts, SMALL_FEATURES.bags(pa.array(texts)), strict=True
    ):
        expected = Counter(reference_feature_indices(text))
        assert dict(zip(indices, weights * expected.total())) == pytest.approx(expected)


def test_scores_are_softmax_of_mean_embedding(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[3:5],
        "so so so",
        random_text(1, 20_000),
    ]

    scored_rows = model.score(
        with_conflicting_columns(
            documents(spark, [(None, text) for text in texts]), "probabilities"
        )
    ).collect()

    for text, row in zip(texts, scored_rows, strict=True):
        assert row.probabilities == pytest.approx(
            reference_probabilities(model, reference_feature_indices(text)), abs=1e-6
        )


def test_sgd_step_matches_finite_difference_gradient():
    normal = np.random.default_rng(3).normal
    indices = [0, 0, 0, 2]
    learning_rate = 0.01
    before = Classifier(
        SMALL_FEATURES, normal(size=(3, 4)), normal(size=(3, 4)), normal(size=3)
    )
    after = copy.deepcopy(before)

    classifier._apply_sgd_step(
        after,
        classifier._Example(np.array([0, 2]), np.array([0.75, 0.25]), 1),
        learning_rate,
    )

    # The embedding update is normalized by the sum of squared feature weights.
    for name, scale in (("output", 1), ("bias", 1), ("embeddings", 0.75**2 + 0.25**2)):
        for index in np.ndindex(getattr(before, name).shape):
            perturbed = copy.deepcopy(before)
            getattr(perturbed, name)[index] += 1e-7
            gradient = (
                np.log(
                    reference_probabilities(before, indices)[1]
                    / reference_probabilities(perturbed, indices)[1]
                )
                / 1e-7
            )
            assert (getattr(before, name) - getattr(after, name))[
                index
            ] * scale / learning_rate == pytest.approx(gradient, abs=1e-5)


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    labels = stored(sample_dir, "labels")
    for label in labels:
        label["quality"] ^= zlib.crc32(b"%d" % label["doc_id"]) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    assert collect_by_id(queries.quality_scores(spark, str(tmp_path))) == collect_by_id(
        queries.quality_scores(spark, sample_dir)
    )


def test_scoring_large_text_without_whitespace_uses_bounded_memory():
    code_lines = (
        "from ledgerloom.llm.classifier import Features, Words, _means",
        "_means(np.ones((2, 1 << 18)), Features(), Words.of(texts)), list(Features().bags(texts))",
    )

    assert measure_peak_memory_mb(code_lines) < 400


def test_fitting_does_not_depend_on_partitioning(examples, model):
    refitted_model = fit(
        *(df.repartition(5) for df in examples),
        TrainingConfig(classes=3),
        SMALL_FEATURES,
    )

    assert np.array_equal(refitted_model.embeddings, model.embeddings)


@pytest.mark.parametrize("bound", [{"max_examples": 1}, {"max_entries": 300}])
def test_training_sample_respects_size_limits(examples, bound):
    bounded_model = fit(*examples, TrainingConfig(classes=3, **bound), SMALL_FEATURES)

    assert 0 < bounded_model.embeddings.any(axis=1).sum() <= 300


def test_empty_training_set_yields_uniform_probabilities(spark):
    untrained_model = fit(
        documents(spark, []), make_labels_df(spark, []), features=SMALL_FEATURES
    )

    assert untrained_model.score(documents(spark, [(1, None)])).collect() == [
        (1, [0.5, 0.5])
    ]
    assert untrained_model.score(documents(spark, [])).isEmpty()

"""Tests for classifier convergence, full-text inference and bounded training samples. The texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterspark.concurrency import run_concurrently
from meterspark.llm import queries
from meterspark.llm.kernels import nbsvm
from meterspark.llm.kernels.byte_cnn import ByteCnn, NetworkSettings
from meterspark.llm.kernels.nbsvm import NbSvm, extract_ngram_features
from meterspark.llm.sampling import SampleSize, is_held_out, sample_rows, sample_texts
from tests.llm.corpora import (
    SYLLABLES,
    awkward_corpus,
    create_documents_df,
    junk,
    prose,
    read_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows, get_sample_data_dir


def test_ngram_features_are_binary_and_do_not_cross_text_boundaries():
    per_text = [
        set(extract_ngram_features([text])[1])
        for text in (b"a b a b a b", b"", b"a b a b a b a b", b"c")
    ]
    row_indices, features = extract_ngram_features([b"a b a b a b", b"", b"c"])
    assert [set(features[row_indices == row]) for row in range(3)] == [
        per_text[2],
        set(),
        per_text[3],
    ]
    assert per_text[0] == per_text[2] and len(features) == len(per_text[0]) + len(
        per_text[3]
    )


def test_coordinate_descent_finds_maximum_margin(monkeypatch):
    monkeypatch.setattr(nbsvm, "_TOLERANCE", 1e-6)
    points = np.array([[1, 1], [1, -1], [3, 0], [-1, 0], [-2, 2]], np.float32)
    weights, bias, _ = nbsvm._fit_svm(
        [np.arange(2)] * 5, list(points), np.array([1, 1, 1, -1, -1.0]), cost=100
    )
    assert [*weights[:2], bias] == pytest.approx([1, 0, 0], abs=1e-3)


def test_quality_model_generalizes_to_unseen_vocabulary():
    rng = random.Random(0)
    labels = np.arange(200) % 5 > 0
    model = NbSvm.fit(
        [(prose if is_clean else junk)(rng, 60).encode() for is_clean in labels], labels
    )
    scores = model.probabilities(
        [(prose if is_clean else junk)(rng, 60, "bb").encode() for is_clean in labels]
    )
    assert scores[labels].min() > scores[~labels].max()


def test_single_class_model_returns_constant_score():
    assert NbSvm.fit([b"a", b"b"], np.array([True, True])).probabilities(
        [b"a", b""]
    ) == pytest.approx([0.75, 0.75])


def test_network_gradients_match_finite_differences():
    network = ByteCnn(
        3, NetworkSettings(embedding_size=2, filter_widths=(2,), filters_per_width=4)
    )
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    windows = np.random.default_rng(0).permutation(24).reshape(8, 3)
    labels = np.arange(3)

    def perturbed_loss(weights, index, delta):
        weights[index] += delta
        logits = network.logits(windows)
        weights[index] -= delta
        return np.mean(np.log(np.exp(logits).sum(axis=1)) - logits[labels, labels])

    for name, gradient in network.gradients(windows, labels).items():
        weights = network.weights[name]
        diffs = [
            perturbed_loss(weights, i, 1e-6) - perturbed_loss(weights, i, -1e-6)
            for i in np.ndindex(weights.shape)
        ]
        np.testing.assert_allclose(
            gradient.ravel(), np.divide(diffs, 2e-6), atol=1e-6, err_msg=name
        )


def test_predicts_majority_language_regardless_of_position():
    rng, languages = random.Random(0), list(SYLLABLES)
    labels = np.arange(60) % 3
    examples = [prose(rng, 50, languages[label]).encode() for label in labels]
    network = ByteCnn(3, NetworkSettings(steps=100)).fit(examples, labels)
    minority_text = prose(rng, 2000, "aa")
    majority_text = prose(rng, 20_000, "bb")
    texts = [
        f"{minority_text} {majority_text}",
        f"{majority_text} {minority_text}",
        prose(rng, 3, "cc"),
    ]
    assert network.probabilities([text.encode() for text in texts]).argmax(
        axis=1
    ).tolist() == [1, 1, 2]


def test_samples_respect_size_limits_regardless_of_partitioning(spark):
    text_col = F.when(F.col("id") % 3 == 1, "copy").otherwise(
        F.lpad(F.col("id").cast("string"), 10, "x")
    )
    df = spark.range(3000).select(
        text_col.alias("text"), (F.col("id") < 3).alias("is_rare")
    )
    sample = sample_texts(df, SampleSize(100, 10**6), "is_rare", balanced=True)
    assert sample.equals(
        sample_texts(
            df.repartition(3), SampleSize(100, 10**6), "is_rare", balanced=True
        )
    )
    assert (
        sample.label.sum() == 3
        and 25 <= (~sample.label).sum() <= 50
        and not sample.duplicated().any()
    )
    assert 190 < sample_texts(df, SampleSize(100, 200)).text.map(len).sum() <= 200
    assert sample_rows(spark.range(3000), 100).count() == 100


def test_held_out_labels_do_not_leak_into_training(spark, awkward_corpus_dir, tmp_path):
    tables = awkward_corpus()
    held_out = dict(
        collect_sorted_rows(
            create_documents_df(spark, [row[:2] for row in tables["documents"]]),
            "doc_id",
            is_held_out(),
        )
    )
    tables["labels"] = [
        (key, 0 if held_out.get(key) else label) for key, label in tables["labels"]
    ]
    tables["documents"] = [
        (key, text, "xx" if held_out[key] else lang)
        for key, text, lang in tables["documents"]
    ]
    relabeled_dir = write_corpus(tmp_path, **tables)
    for query in (queries.quality_classifier, queries.language_id):
        tasks = [
            lambda: collect_sorted_rows(query(spark, awkward_corpus_dir)),
            lambda: collect_sorted_rows(query(spark, relabeled_dir)),
        ]
        original_rows, relabeled_rows = run_concurrently(spark, tasks)
        assert original_rows == [pytest.approx(row) for row in relabeled_rows]


def test_quality_classifier_meets_per_class_recall_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.01")
    labels = dict(read_columns(data_dir, "labels", "doc_id", "quality"))
    held_out = collect_sorted_rows(
        queries.quality_classifier(spark, data_dir).filter("held_out"),
        "doc_id",
        "predicted",
    )
    for quality, min_recall in ((1, 0.98), (0, 0.9)):
        assert (
            np.mean(
                [
                    predicted == quality
                    for key, predicted in held_out
                    if labels.get(key) == quality
                ]
            )
            >= min_recall
        )

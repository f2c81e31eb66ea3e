"""Tests for the toxicity and quality classifiers: numerics, held-out accuracy and edge cases."""

import copy
import tracemalloc
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.texts import documents, labels, make_edge_case_rows, generate_text, table
from tierfill.llm.calibration import fit_isotonic
from tierfill.llm.corpus import text_bytes
from tierfill.llm.labels import binary_labels, held_out
from tierfill.llm.quality.classifier import (
    KernelConfig,
    fit_quality_model,
    score_quality,
)
from tierfill.llm.quality.statistics import STATISTICS, text_statistics
from tierfill.llm.queries import quality_scores, read_table, toxicity_scores
from tierfill.llm.toxicity import classifier
from tierfill.llm.toxicity.network import (
    NetworkConfig,
    compute_gradients,
    hash_words,
    train,
)

SMALL_ARCHITECTURE = NetworkConfig(buckets=2**16)
QUERIES = {"toxic": toxicity_scores, "quality": quality_scores}


def make_toxicity_samples(count):
    """Return synthetic texts and their labels. Every fourth text contains a made-up insult."""
    rng = Random(count)
    targets = [i % 4 == 0 for i in range(count)]
    texts = [
        f"{generate_text(rng, 30)} {'Grumblefart,' * target} {generate_text(rng, 30)}"
        for target in targets
    ]
    return texts, np.array(targets, int)


# The sample's toxicity labels are noisy: about one toxic text in sixteen has no abusive word.
@pytest.mark.parametrize(("column", "recall"), [("toxic", 0.88), ("quality", 0.93)])
def test_held_out_accuracy(spark, samples, column, recall):
    sf_dir = str(samples / "sf0.1")
    scored = QUERIES[column](spark, sf_dir).join(
        read_table(spark, sf_dir, "labels"), "doc_id"
    )
    positive_rates = collect_sorted_rows(
        scored.filter("held_out").groupBy(column).avg("predicted")
    )
    assert positive_rates[0][1] < 0.02 and positive_rates[1][1] > recall


@pytest.mark.parametrize("column", QUERIES)
def test_scores_ignore_held_out_labels_language_and_source(
    spark, samples, tmp_path, column
):
    sf_dir = str(samples / "sf0.001")
    flipped = F.when(held_out(), 1 - F.col(column)).otherwise(F.col(column))
    flipped_labels = read_table(spark, sf_dir, "labels").withColumn(column, flipped)
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    masked_docs = read_table(spark, sf_dir).withColumns(
        {"lang": F.lit("xx"), "source": F.lit("")}
    )
    masked_docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (QUERIES[column](spark, str(path)) for path in (sf_dir, tmp_path))
    assert_same_rows(
        collect_sorted_rows(before, "doc_id", "score"),
        collect_sorted_rows(after, "doc_id", "score"),
    )


def test_drops_invalid_and_conflicting_labels(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    assert collect_sorted_rows(
        binary_labels(labels(spark, rows, "toxic"), "toxic")
    ) == [(1, 1), (5, 0)]


def test_isotonic_calibration_pools_violators():
    bin_counts = [(0, 4, 0), (3, 2, 2), (4, 6, 2), (9, 5, 5)]
    calibrate = fit_isotonic(
        [Row(bin=b, rows=n, positives=k) for b, n, k in bin_counts], 10
    )
    assert calibrate(np.array([-3, 0.2, 0.35, 0.45, 2])) == pytest.approx(
        [0, 0.25, 0.5, 0.5, 1]
    )


def test_gradients_match_finite_differences():
    texts, targets = make_toxicity_samples(8)
    network = train(
        pa.array(texts), targets, NetworkConfig(buckets=2**10, least_steps=3)
    )
    examples = list(hash_words(pa.array(texts), 2**10))
    rows, gradients = compute_gradients(network, examples, targets)

    def loss(name, step):
        perturbed = copy.deepcopy(network)
        getattr(perturbed, name)[rows if name == "embeddings" else slice(None)] += step
        return -np.log(np.abs(1 - targets - perturbed.score(pa.array(texts)))).mean()

    for name, gradient in vars(gradients).items():
        step = 2e-4 * gradient / np.linalg.norm(gradient)
        slope = (loss(name, step) - loss(name, -step)) / 4e-4
        assert slope == pytest.approx(np.linalg.norm(gradient), rel=0.05), name


def test_wide_filters_learn_word_order():
    rng = Random(0)
    targets = np.arange(600) % 2
    phrases = ["lost get", "get lost"]
    filler = "a b c d e f".split()
    texts = [
        " ".join(
            [*rng.choices(filler, k=4), phrases[target], *rng.choices(filler, k=4)]
        )
        for target in targets
    ]
    network = train(pa.array(texts[:400]), targets[:400], SMALL_ARCHITECTURE)
    assert ((network.score(pa.array(texts[400:])) > 0.5) == targets[400:]).mean() > 0.98


def test_flags_multiple_toxic_markers_but_not_a_single_marker():
    rng = Random(0)
    # Synthetic insults: clean texts occasionally contain one, while toxic texts contain five.
    markers = [f"{letter * 3}grumble" for letter in "abcdefghijklmnopqrst"]
    counts = np.array([5, 5, 5, 1, *[0] * 8] * 75)
    texts = [
        " ".join(
            f"{word} {generate_text(rng, 8)}"
            for word in [*rng.sample(markers, count), ""]
        )
        for count in counts
    ]
    network = train(
        pa.array(texts[:600]), (counts[:600] > 1).astype(int), SMALL_ARCHITECTURE
    )
    flagged = network.score(pa.array(texts[600:])) >= classifier.DEFAULT_THRESHOLD
    assert (
        flagged[counts[600:] > 1].mean() > 0.95 and not flagged[counts[600:] <= 1].any()
    )


def test_language_thresholds_shrink_toward_pooled_threshold(spark):
    rows = [("en", 0.505, 0), ("en", 0.915, 1)] * 6 + [
        ("de", 0.105, 0),
        ("de", 0.415, 1),
    ] * 2
    rows += [("fr", 0.005, 0), ("es", 0.3, None)]
    scored = table(spark, rows, lang=pa.string(), score=pa.float64(), label=pa.int64())
    thresholds = dict(
        collect_sorted_rows(
            classifier.calibrate_language_thresholds(scored, 2), "lang", "threshold"
        )
    )
    pooled = dict.fromkeys(["en", "es", "fr"], 0.71)
    assert thresholds == pytest.approx({"de": (0.26 + 0.71) / 2, **pooled})


def test_each_sample_language_gets_a_distinct_threshold(spark, samples):
    sf_dir = str(samples / "sf0.1")
    labeled_df = read_table(spark, sf_dir).join(
        read_table(spark, sf_dir, "labels"), "doc_id"
    )
    held_out_df = (
        toxicity_scores(spark, sf_dir).join(labeled_df, "doc_id").filter("held_out")
    )
    thresholds = dict(
        collect_sorted_rows(held_out_df.select("lang", "threshold").distinct())
    )
    assert (
        len(thresholds)
        == len(set(thresholds.values()) - {classifier.DEFAULT_THRESHOLD})
        == 4
    )
    rates = dict(
        collect_sorted_rows(
            held_out_df.groupBy("toxic").agg(F.expr("avg(int(rejected))"))
        )
    )
    assert rates[0] < 0.02 and rates[1] > 0.88


def test_chunked_scoring_matches_reference_forward_pass(monkeypatch):
    texts, targets = make_toxicity_samples(12)
    network = train(
        pa.array(texts), targets, NetworkConfig(buckets=2**10, least_steps=20)
    )
    texts = pa.array([*texts, "", "one", " ".join(texts)])
    expected = []
    for words in hash_words(texts, 2**10):
        vectors = [
            *(network.embeddings[rows].sum(axis=0) for rows in words),
            *np.zeros((2, 8)),
        ]
        pooled = [
            max(
                [
                    0,
                    *(
                        (kernel * vectors[i : i + 3]).sum() + bias
                        for i in range(len(words))
                    ),
                ]
            )
            for kernel, bias in zip(network.filters, network.filter_bias)
        ]
        expected.append(
            1 / (1 + np.exp(-network.output @ pooled - network.output_bias[0]))
        )
    monkeypatch.setattr("tierfill.llm.buffers._SLICE_BYTES", 20)
    monkeypatch.setattr("tierfill.llm.toxicity.network._WORDS_AT_ONCE", 2)
    assert network.score(texts) == pytest.approx(expected, abs=1e-5)


@pytest.mark.usefixtures("as_if_large")
def test_detects_insult_at_end_of_long_text_and_keeps_edge_case_rows(
    spark, monkeypatch
):
    texts, targets = make_toxicity_samples(300)
    rows = [
        *enumerate(texts),
        (500, generate_text(Random(1), 40_000) + " grumblefart"),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows)
    labels_df = labels(spark, enumerate(targets.tolist()), "toxic")
    training_texts = []
    monkeypatch.setattr(
        classifier, "train", lambda *a: training_texts.extend(a[0]) or train(*a)
    )
    config = classifier.TrainingConfig(
        max_rows=250, max_bytes=70_000, architecture=SMALL_ARCHITECTURE
    )
    filtered_df = classifier.drop_toxic(docs, labels_df, training=config)
    assert 60_000 < sum(len(text.as_buffer()) for text in set(training_texts)) <= 70_000
    assert filtered_df.columns == docs.columns
    expected = [row for row in rows if "rumblefart" not in (row[1] or "")]
    assert_same_rows(collect_sorted_rows(filtered_df, "doc_id", "text"), expected)


def test_peak_memory_stays_below_input_size_for_50_mb_text():
    texts, targets = make_toxicity_samples(100)
    network = train(pa.array(texts), targets, SMALL_ARCHITECTURE)
    large_text = f"{texts[1]} " * 150_000
    texts = pa.array([large_text + "grumblefart"])
    tracemalloc.start()
    (score,), (_, peak) = network.score(texts), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert score > 0.7 and peak < 50e6 < len(large_text)


def test_text_statistics_match_hand_computed_values(spark):
    docs = documents(
        spark, [(1, "go go go home.\nA1 | x\nA1 | x"), (2, None), (3, "x")]
    )
    stats = dict(
        collect_sorted_rows(
            docs.coalesce(1).select("doc_id", text_statistics(text_bytes()))
        )
    )
    log_lengths = np.log1p([28, 19 / 10, 26 / 3])
    ratios = [2 / 28, 2 / 28, 1 / 28, 2 / 28, 0.9, 0.5, 0.3, 0.2, 0.7, 2 / 3, 1 / 3]
    assert stats[1] == pytest.approx([*log_lengths, *ratios])
    assert stats[2] == [0] * len(STATISTICS)
    assert dict(zip(STATISTICS, stats[3]))["stutter_share"] == 0


def test_aggregated_normal_equations_match_gaussian_kernel_ridge_fit(spark):
    points = (
        np.random.default_rng(0).normal(size=(400, len(STATISTICS))).astype(np.float32)
    )
    targets = (points[:, 0] > 0).astype(int)
    stats_df = table(
        spark, enumerate(points), doc_id=pa.int64(), statistics=pa.list_(pa.float32())
    )
    model = fit_quality_model(
        stats_df, labels(spark, enumerate(targets.tolist()), "label")
    )
    features = model.features(points)
    kernel = KernelConfig()
    gram = features.T @ features + kernel.ridge * np.eye(features.shape[1])
    assert model.weights == pytest.approx(
        np.linalg.solve(gram, features.T @ targets), abs=1e-6
    )
    squared_distances = (((points[:, None] - points) / points.std(axis=0)) ** 2).sum(
        axis=2
    )
    exact_kernel = np.exp(-squared_distances / 2 / kernel.bandwidth**2)
    assert np.abs(features @ features.T - exact_kernel).mean() < 0.06


def test_quality_scores_match_numpy_ridge_and_isotonic_reference(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(300, len(STATISTICS))).astype(np.float32)
    targets = (points[:, 0] + rng.normal(size=300) > 0).astype(int)
    stats_df = table(
        spark, enumerate(points), doc_id=pa.int64(), statistics=pa.list_(pa.float32())
    )
    model = fit_quality_model(
        stats_df, labels(spark, enumerate(targets.tolist()), "label")
    )
    fold = F.pmod(F.xxhash64("statistics"), F.lit(4))
    _, folds, scores = np.array(
        collect_sorted_rows(stats_df, "doc_id", fold, model.score("statistics"))
    ).T
    features = model.features(points)

    def fit_predict_ridge(mask):
        gram = features[mask].T @ features[mask] + KernelConfig().ridge * np.eye(
            features.shape[1]
        )
        return features @ np.linalg.solve(gram, features[mask].T @ targets[mask])

    out_of_fold = np.choose(
        folds.astype(int), [fit_predict_ridge(folds != k) for k in range(4)]
    )
    bins, bin_idx = np.unique(
        np.floor(1000 * out_of_fold).clip(0, 999), return_inverse=True
    )
    counts, positives = (
        np.append(0, np.bincount(bin_idx, x).cumsum()) for x in (None, targets)
    )
    means = (positives - positives[:, None]) / np.maximum(counts - counts[:, None], 1)
    isotonic_values = [
        means[: i + 1, i + 1 :].min(axis=1).max() for i in range(len(bins))
    ]
    expected = np.interp(
        fit_predict_ridge(folds >= 0), (bins + 0.5) / 1000, isotonic_values
    )
    assert scores == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("score", [classifier.score_toxicity, score_quality])
@pytest.mark.parametrize(
    "known", [[], [(9001, 0), (9004, 1), (9005, 1), (77, 0), (None, 1)]]
)
def test_scores_edge_case_rows_with_few_or_no_labels(spark, score, known):
    scored = score(
        documents(spark, make_edge_case_rows(2000)),
        labels(spark, known, "mark"),
        "mark",
    )
    assert_same_rows(
        collect_sorted_rows(scored, "doc_id"),
        [row[:1] for row in make_edge_case_rows(0)],
    )
    assert all(
        0 <= value <= (1 if known else 0.1)
        for (value,) in collect_sorted_rows(scored, "score")
    )
    assert (
        scored.filter("doc_id IN (9001, 9002)").select("score").distinct().count() == 1
    )


@pytest.mark.parametrize("score", [classifier.score_toxicity, score_quality])
def test_empty_input_returns_no_rows(spark, score):
    assert (
        score(documents(spark, []), labels(spark, [(1, 1)], "mark"), "mark").collect()
        == []
    )

"""Test PII detection and redaction. All addresses, numbers and credentials here are synthetic."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.sentences import SENTENCES
from tests.llm.texts import documents, make_edge_case_rows, generate_text
from tierfill.llm.pii.boosting import fit_boosted_trees
from tierfill.llm.pii.detector import (
    _select_thresholds,
    detect_pii,
    fit_detector,
    redact,
)
from tierfill.llm.pii.patterns import BASE_KINDS, find_base_spans
from tierfill.llm.pii.synthesis import generate_synthetic_examples
from tierfill.llm.queries import personal_data, read_table

TEXT_FRAGMENTS = [*"a_@.+- (0)9é", "b.c", "255.", "256", "1.2.3.4"]
TEXT_FRAGMENTS += ["4111 1111 1111 1111", "+1 202 555 0100"]


def reference_base_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card_number(value):
        doubled = [
            (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[digit]
            for digit in extract_digits(value)[-2::-2]
        ]
        return (
            12 <= len(extract_digits(value)) <= 19
            and sum(doubled + extract_digits(value)[::-2]) % 10 == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(BASE_KINDS, rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark, samples):
    return fit_detector(
        generate_synthetic_examples(read_table(spark, str(samples / "sf0.01")))
    )


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
@settings(max_examples=1500, deadline=None)
def test_linear_time_search_matches_reference_regexes(text):
    assert find_base_spans(text) == reference_base_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "@a.b ", "+1 ", "a:", "a at b dot "]
)
def test_search_is_not_quadratic_on_repetitive_input(detector, unit):
    (spans,) = detector.find(
        pa.array([unit * (200_000 // len(unit)) + "; ann@example.org"])
    )
    assert spans[-1].kind == "email"


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(3000, 4)).astype(np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.3)
    model = fit_boosted_trees(features[:2000], labels[:2000], trees=30)
    assert ((model.probability(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_vectorized_prediction_matches_per_tree_traversal():
    rows = np.random.default_rng(1).integers(5, size=(300, 4)).astype(np.float32)
    model = fit_boosted_trees(rows, rows.sum(axis=1) > 8, trees=5, depth=3)

    def get_leaf_value(row, features, thresholds, leaves, node=0):
        while node < len(thresholds):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(thresholds)]

    margins = np.array(
        [sum(get_leaf_value(row, *tree) for tree in zip(*model.trees)) for row in rows]
    )
    assert model.probability(rows) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_selects_threshold_where_calibrated_probability_reaches_confidence():
    bin_counts = [
        ("sure", 20, 10, 0),
        ("sure", 60, 10, 10),
        ("vague", 20, 10, 1),
        ("vague", 199, 10, 4),
    ]
    histogram = [
        Row("kind", "bin", "rows", "positives")(*entry) for entry in bin_counts
    ]
    assert _select_thresholds(histogram, 0.5) == {"sure": 41 / 200}


def test_precision_and_recall_on_unseen_vocabulary(spark, detector):
    docs_df = documents(
        spark, [(doc_id, generate_text(Random(doc_id), 40)) for doc_id in range(50)]
    )
    examples = generate_synthetic_examples(docs_df, examples=3000).toArrow()
    detected = detector.find(examples["text"].combine_chunks())
    detected = {(row, *span) for row, spans in enumerate(detected) for span in spans}
    model_spans = {span for span in detected if span[1] not in BASE_KINDS}
    expected = enumerate(examples["spans"].to_pylist())
    expected = {(row, *span.values()) for row, spans in expected for span in spans}
    assert (
        len(model_spans & expected) / len(model_spans) > 0.97
        and len(model_spans & expected) / len(expected) > 0.95
    )


def test_precision_and_recall_on_handwritten_sentences_in_four_languages(detector):
    texts = [re.sub("[{}]", "", sentence) for sentence in SENTENCES]
    expected = {(x, value) for x in SENTENCES for value in re.findall("{(.*?)}", x)}
    detected = {
        (sentence, text[span.start : span.end])
        for sentence, text, spans in zip(
            SENTENCES, texts, detector.find(pa.array(texts))
        )
        for span in spans
    }
    assert len(detected & expected) >= 0.9 * max(len(detected), len(expected)), (
        detected ^ expected
    )


def test_redaction_depends_on_context(spark, detector):
    redactions = {
        "Please call 2025550143 today.": "Please call [TELEPHONE] today.",
        "She was born on 1984-03-12 in Lyon.": "She was born on [BIRTHDAY] in Lyon.",
        "𝔘 ann@example.org or ann [at] example [dot] org": "𝔘 [EMAIL] or [MAILBOX]",
        "use password=hunter2abc at 192.0.2.7": "use password=[SECRET] at [IP]",
        "+4111 1111 1117": "[PHONE]",
    }
    non_pii_texts = [
        "Your order 2025550143 left.",
        "It was published 1984-03-12 here.",
        "Note: something",
    ]
    rows = list(enumerate([*redactions, *non_pii_texts])) + make_edge_case_rows()
    docs_df = documents(spark, rows)
    redacted_df = redact(docs_df, detector)
    assert redacted_df.columns == docs_df.columns
    expected = [(doc_id, redactions.get(text, text)) for doc_id, text in rows]
    assert_same_rows(collect_sorted_rows(redacted_df, "doc_id", "text"), expected)
    assert detect_pii(docs_df, detector).filter("size(spans) > 0").count() == len(
        redactions
    )


def test_no_documents(spark):
    docs_df = documents(spark, [])
    assert (
        detect_pii(
            docs_df, fit_detector(generate_synthetic_examples(docs_df))
        ).collect()
        == []
    )


def test_query_matches_reference_on_sample_data(spark, samples):
    results_by_id = {
        row.doc_id: row
        for row in personal_data(spark, str(samples / "sf0.01")).collect()
    }
    for doc in pq.read_table(samples / "sf0.01/documents.parquet").to_pylist():
        row, base_spans = results_by_id.pop(doc["doc_id"]), reference_base_spans(
            doc["text"]
        )
        serialized_spans = [
            ":".join(map(str, span))
            for span in sorted(base_spans, key=lambda span: span[1])
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert row.n_spans == row.spans.count(":") / 2
        has_secret = re.search("password=|token = |AKIA", doc["text"])
        assert (row.spans != ",".join(serialized_spans)) == bool(has_secret)
    assert not results_by_id

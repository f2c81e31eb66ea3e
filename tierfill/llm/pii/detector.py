"""Train and calibrate the PII candidate classifier, and apply it to a corpus."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tierfill.llm.calibration import fit_isotonic, score_histogram
from tierfill.llm.corpus import unpack_row, sanitized_text, row_struct
from tierfill.llm.pii.boosting import BoostedTrees, fit_boosted_trees
from tierfill.llm.pii.candidates import (
    CANDIDATE_KINDS,
    context_words,
    extract_features,
    matching_rows,
    generate_candidates,
)
from tierfill.llm.pii.patterns import BASE_CUE, BASE_KINDS, Span, find_base_spans
from tierfill.llm.steps import materialize_to_scratch

KINDS = BASE_KINDS + CANDIDATE_KINDS
SPANS_SQL = "array<struct<kind: string, start: int, end: int>>"
SPANS_ARROW = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

MAX_TRAINING_CANDIDATES = 20_000

_VOCABULARY_SIZE = 96
_SCORE_BINS = 200
_CANDIDATE_BATCH_SIZE = 1024
_MARGIN_CHARACTERS = 64


@dataclass(frozen=True)
class Detector:
    """Boosted trees with a score threshold per kind. With no thresholds, finds only base spans."""

    vocabulary: Sequence[str] = ()
    trees: BoostedTrees | None = None
    thresholds: Mapping[str, float] = field(default_factory=dict)

    def scores(self, text: str, spans: Sequence[Span]) -> Iterator[float]:
        """Yield the uncalibrated probability for each span."""
        for offset in range(0, len(spans), _CANDIDATE_BATCH_SIZE):
            batch = spans[offset : offset + _CANDIDATE_BATCH_SIZE]
            features = np.array(
                [extract_features(text, span, self.vocabulary) for span in batch],
                np.float32,
            )
            yield from self.trees.probability(features).tolist()

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's base spans and accepted candidates, sorted by start and then kind."""
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(matching_rows(texts, BASE_CUE)):
            spans_by_row[row] = find_base_spans(texts[row].as_py())
        for row, text, candidates in (
            generate_candidates(texts) if self.thresholds else ()
        ):
            spans_by_row[row] += self._accepted(text, candidates, spans_by_row[row])
        for spans in spans_by_row:
            spans.sort(key=lambda span: (span.start, KINDS.index(span.kind)))
        return spans_by_row

    def _accepted(
        self, text: str, candidates: list[Span], base_spans: list[Span]
    ) -> list[Span]:
        """Return candidates that meet their threshold, resolving overlaps by length, then score."""
        base_mask, accepted_mask = np.zeros((2, len(text)), bool)
        for span in base_spans:
            base_mask[span.start : span.end] = True
        new_spans = [
            span for span in candidates if not base_mask[span.start : span.end].all()
        ]
        ranked = sorted(
            (span.start - span.end, -score, span)
            for span, score in zip(new_spans, self.scores(text, new_spans))
            if score >= self.thresholds.get(span.kind, np.inf)
        )
        accepted = []
        for *_, span in ranked:
            if not accepted_mask[span.start : span.end].any():
                accepted_mask[span.start : span.end] = True
                accepted.append(span)
        return accepted


def fit_detector(
    annotated: DataFrame,
    confidence: float = 0.5,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
) -> Detector:
    """Train a detector on rows of ``text`` and ``spans`` in which all PII is annotated.

    The trees are fitted on at most ``max_candidates`` candidates, sampled by hash from 75% of the
    texts. All candidates in the holdout texts are used for calibration: each kind's threshold is
    the lowest score whose calibrated probability reaches ``confidence``. If there is a ``phrase``
    column, texts sharing a phrase go to the same split, so calibration uses unseen wording.
    """
    phrase = F.col("phrase" if "phrase" in annotated.columns else "text")
    is_holdout = F.pmod(F.xxhash64(F.coalesce(phrase, "text")), F.lit(4)) == 0
    examples = materialize_to_scratch(
        annotated.select(sanitized_text(), "spans", is_holdout)
        .toDF("text", "spans", "held_back")
        .mapInArrow(
            _label_candidates,
            "text string, kind string, start long, end long, label long, held_back boolean",
        )
    )
    sampling_key = F.xxhash64(*examples.columns)
    train_rows = (
        examples.filter("NOT held_back").orderBy(sampling_key).take(max_candidates)
    )
    if not train_rows:
        return Detector()
    vocabulary = _select_vocabulary(train_rows)
    features = np.array(
        [extract_features(row.text, _to_span(row), vocabulary) for row in train_rows],
        np.float32,
    )
    detector = Detector(
        vocabulary,
        fit_boosted_trees(features, np.array([row.label for row in train_rows])),
    )
    scored = examples.filter("held_back").mapInArrow(
        partial(_score_candidates, detector), "kind string, label long, score double"
    )
    histogram = score_histogram(scored, _SCORE_BINS, "kind").collect()
    return replace(detector, thresholds=_select_thresholds(histogram, confidence))


def detect_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add a ``spans`` column (``kind``, ``start``, ``end``) with the PII in each row's full text.

    Spans of the base kinds are always included, and the detector adds spans of other kinds. Spans
    are sorted by start, with ties broken by :data:`KINDS` order. Null and empty texts have no
    spans. Rows are processed independently, so ids and duplicates have no effect. Empty input
    returns no rows.
    """

    @F.arrow_udf(SPANS_SQL)
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(detector.find(texts), SPANS_ARROW)

    with_spans = docs.select(row_struct(), find_spans(sanitized_text()).alias("spans"))
    return unpack_row(with_spans, spans=F.col("spans"))


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each PII span, or group of overlapping spans, with a tag such as ``[EMAIL]``.

    All rows and columns are preserved, regardless of id or name. Null and empty texts are
    unchanged, and long texts are redacted in full. Empty input returns no rows.
    """

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_replace_spans_with_tags, texts.to_pylist(), detector.find(texts)),
            pa.string(),
        )

    redacted_text = F.when(F.col("text").isNotNull(), redact_texts(sanitized_text()))
    return unpack_row(
        docs.select(row_struct(), redacted_text.alias("text")), text=F.col("text")
    )


def _replace_spans_with_tags(text: str, spans: Sequence[Span]) -> str:
    segments, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            segments += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*segments, text[cursor:]])


def _to_span(example: Row | dict) -> Span:
    return Span(example["kind"], example["start"], example["end"])


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label candidates against the annotations, keeping enough context for feature extraction."""
    for batch in batches:
        examples = []
        for row, text, candidates in generate_candidates(batch["text"]):
            annotated_spans = set(map(_to_span, batch["spans"][row].as_py() or ()))
            for span in candidates:
                offset = max(0, span.start - _MARGIN_CHARACTERS)
                examples.append(
                    {
                        "text": text[offset : span.end + _MARGIN_CHARACTERS],
                        **Span(
                            span.kind, span.start - offset, span.end - offset
                        )._asdict(),
                        "label": int(span in annotated_spans),
                        "held_back": batch["held_back"][row].as_py(),
                    }
                )
        if examples:
            yield pa.RecordBatch.from_pylist(examples)


def _score_candidates(
    detector: Detector, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [
            next(detector.scores(row["text"], [_to_span(row)]))
            for row in batch.to_pylist()
        ]
        yield batch.select(["kind", "label"]).append_column("score", pa.array(scores))


def _select_vocabulary(examples: Sequence[Row]) -> list[str]:
    """Select the context words whose positive rate differs most significantly from the base rate."""
    base_rate = sum(row.label for row in examples) / len(examples)
    counts, residuals = Counter(), Counter()
    for row in examples:
        for word in context_words(row.text, _to_span(row)):
            counts[word] += 1
            residuals[word] += row.label - base_rate
    ranked = sorted(
        counts, key=lambda word: (-residuals[word] ** 2 / counts[word], word)
    )
    return ranked[:_VOCABULARY_SIZE]


def _select_thresholds(histogram: Sequence[Row], confidence: float) -> dict[str, float]:
    grid = np.arange(1, _SCORE_BINS) / _SCORE_BINS
    thresholds = {}
    for kind in {row.kind for row in histogram}:
        probabilities = fit_isotonic(
            [row for row in histogram if row.kind == kind], _SCORE_BINS
        )(grid)
        if probabilities[-1] >= confidence:
            thresholds[kind] = float(grid[np.argmax(probabilities >= confidence)])
    return thresholds

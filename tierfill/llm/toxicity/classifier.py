"""Train the network on a bounded sample, calibrate it on all labels, and score a corpus."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierfill.llm.calibration import score_histogram
from tierfill.llm.corpus import (
    doc_id,
    document_key,
    text,
    sanitized_text,
    exclude_documents,
)
from tierfill.llm.labels import binary_labels
from tierfill.llm.steps import lookup_join, materialize_to_scratch
from tierfill.llm.toxicity.network import NetworkConfig, TextCNN, train

DEFAULT_THRESHOLD = 0.7

_SCORE_BINS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Training and calibration settings.

    The training sample is capped at ``max_rows`` texts and ``max_bytes`` in total. Thresholds are
    calibrated on held-out scores for all labels, which requires one extra network for each of the
    sample's ``folds``. Each language's threshold is shrunk toward the pooled threshold, which is
    weighted as ``pooled_weight`` minority-class examples.
    """

    max_rows: int = 12_000
    max_bytes: int = 40 * 2**20
    folds: int = 3
    pooled_weight: float = 20
    architecture: NetworkConfig = NetworkConfig()


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on ``column`` of ``labels`` and score each row of ``docs``, which must have ``lang``.

    Return ``doc_id``, a ``score`` between 0 and 1, the language's ``threshold``, and ``rejected``,
    which is true when the score is at or above the threshold. The score depends only on the full
    text, so identical texts and duplicate rows get the same score. Long texts are scored in chunks
    to bound memory use, which does not change the result.

    Null text is scored as empty. Rows with null IDs are scored but excluded from training, and a
    null language forms its own group. If there are no usable labels, nothing is rejected. Other
    columns are ignored. Empty input produces an empty result.
    """
    classified = _classify_documents(docs, labels, column, training)
    return classified.select("doc.doc_id", "score", "threshold", "rejected")


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`score_toxicity` rejects, leaving the rest unchanged."""
    rejected = _classify_documents(docs, labels, column, training).filter("rejected")
    return exclude_documents(
        docs, materialize_to_scratch(rejected.select("doc").distinct())
    )


def calibrate_language_thresholds(scored: DataFrame, pooled_weight: float) -> DataFrame:
    """Calibrate a ``threshold`` for each ``lang`` in ``scored``, using the rows with a ``label``.

    Each threshold is the ``score`` cutoff with the fewest misclassifications in that language,
    shrunk toward the best pooled cutoff across languages. Fewer examples mean stronger shrinkage,
    and a language with none uses the pooled cutoff.
    """
    histogram = materialize_to_scratch(
        score_histogram(scored.filter("label IS NOT NULL"), _SCORE_BINS, "lang")
    )
    pooled_row = (
        _find_best_thresholds(histogram.withColumn("lang", F.lit("")))
        .filter("examples > 0")
        .first()
    )
    pooled_threshold = pooled_row.cut if pooled_row else DEFAULT_THRESHOLD
    language_weight = F.try_divide("examples", F.col("examples") + pooled_weight)
    threshold = pooled_threshold + F.zeroifnull(
        language_weight * (F.col("cut") - pooled_threshold)
    )
    languages = scored.groupBy("lang").agg(F.count("*").alias("documents"))
    calibrated = languages.join(_find_best_thresholds(histogram), "lang", "left")
    return calibrated.select("lang", "documents", threshold.alias("threshold"))


def _find_best_thresholds(histogram: DataFrame) -> DataFrame:
    """Return each language's minimum-error ``cut`` and its minority-class count, ``examples``.

    Ties are broken by taking the median cutoff.
    """
    negatives = F.col("rows") - F.col("positives")
    errors = F.when(F.col("bin") >= F.col("cut"), negatives).otherwise(
        F.col("positives")
    )
    return (
        histogram.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(_SCORE_BINS - 1)))
        )
        .groupBy("lang", "cut")
        .agg(
            F.sum(errors).alias("errors"),
            F.least(F.sum("positives"), F.sum(negatives)).alias("examples"),
        )
        .withColumn("fewest", F.min("errors").over(Window.partitionBy("lang")))
        .filter("errors = fewest")
        .groupBy("lang", "examples")
        .agg(
            F.expr(
                f"percentile_disc(0.5) WITHIN GROUP (ORDER BY cut) / {_SCORE_BINS} AS cut"
            )
        )
    )


def toxicity(spark: SparkSession, network: TextCNN, content: Column) -> Column:
    """Score a non-null text column. The broadcast size depends only on the architecture."""
    weights = spark.sparkContext.broadcast(vars(network))

    @F.arrow_udf("double")
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(TextCNN(**weights.value).score(texts))

    return score_batch(content)


def _classify_documents(
    docs: DataFrame, labels: DataFrame, column: str, training: TrainingConfig
) -> DataFrame:
    labels = materialize_to_scratch(binary_labels(labels, column))
    examples = (
        _sample_training_examples(docs, labels, training).orderBy("digest").toArrow()
    )
    # Safe to broadcast: like the sample, this table has at most ``max_rows`` rows.
    held_out_scores = F.broadcast(
        docs.sparkSession.createDataFrame(out_of_fold_scores(examples, training))
    )
    network = train(
        examples["text"], examples["label"].to_numpy(), training.architecture
    )
    score = toxicity(docs.sparkSession, network, sanitized_text())
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")
    scored = materialize_to_scratch(
        docs.select(document_key(), lang, score.alias("score"))
    )
    labelled = (
        scored.select("doc.*", "lang", "score")
        .join(held_out_scores, "digest", "left")
        .withColumn("score", F.coalesce("unseen_score", "score"))
        .join(labels, "doc_id", "left")
    )
    thresholds = materialize_to_scratch(
        calibrate_language_thresholds(labelled, training.pooled_weight)
    )
    with_thresholds = lookup_join(scored, thresholds, ["lang"], matches="documents")
    return with_thresholds.withColumn("rejected", F.col("score") >= F.col("threshold"))


def out_of_fold_scores(examples: pa.Table, training: TrainingConfig) -> pa.Table:
    """Return an ``unseen_score`` per ``digest``, from a network trained on the other folds."""
    scores = np.zeros(len(examples))
    for start, stop in pairwise(
        np.linspace(0, len(examples), training.folds + 1, dtype=int)
    ):
        train_split = pa.concat_tables([examples[:start], examples[stop:]])
        network = train(
            train_split["text"], train_split["label"].to_numpy(), training.architecture
        )
        scores[start:stop] = network.score(
            examples["text"][start:stop].combine_chunks()
        )
    return pa.table({"digest": examples["digest"], "unseen_score": scores})


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Sample distinct, untruncated texts by hash, within the row and byte limits.

    Each text is returned with its ``label`` and ``digest``.
    """
    matched_labels = labels.join(docs.select(doc_id()).distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(
        training.max_rows
    )
    texts = docs.select(
        doc_id(), F.xxhash64(text()).alias("digest"), sanitized_text().alias("text")
    )
    candidates = materialize_to_scratch(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .filter(F.octet_length("text") <= training.max_bytes)
        .groupBy("digest", "text")
        .agg(F.max("label").alias("label"))
    )
    sizes = candidates.select("digest", F.octet_length("text").alias("bytes"))
    cumulative_bytes = F.sum("bytes").over(Window.orderBy("digest"))
    within_limits = (
        sizes.orderBy("digest")
        .limit(training.max_rows)
        .withColumn("so_far", cumulative_bytes)
        .filter(F.col("so_far") <= training.max_bytes)
    )
    return candidates.join(F.broadcast(within_limits), "digest", "left_semi")

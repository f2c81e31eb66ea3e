"""Corpus-level queries that run each operator on Parquet tables and hash large output values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfill.llm import sharding
from tierfill.llm.collocations.mining import mine_collocations
from tierfill.llm.corpus import doc_id, text, text_bytes
from tierfill.llm.decontamination import flag_contaminated
from tierfill.llm.embeddings.dedup import near_duplicate_vectors
from tierfill.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from tierfill.llm.labels import held_out
from tierfill.llm.line_dedup import remove_boilerplate
from tierfill.llm.packing import pack_documents
from tierfill.llm.pii.detector import detect_pii, fit_detector
from tierfill.llm.pii.patterns import BASE_KINDS
from tierfill.llm.pii.synthesis import generate_synthetic_examples
from tierfill.llm.quality.classifier import score_quality
from tierfill.llm.repeats.dedup import remove_duplicate_substrings
from tierfill.llm.simhash.dedup import find_near_duplicates
from tierfill.llm.toxicity.classifier import DEFAULT_THRESHOLD, score_toxicity

PASSAGE_WORDS = 51
SHARDS = 16
QUALITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the classifier training labels, excluding the held-out third."""
    return read_table(spark, folder, "labels").filter(~held_out())


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and summarize the result per document.

    Duplicate passages of over 50 words are also reported, even if they are under 400 bytes.
    """
    return remove_duplicate_substrings(
        read_table(spark, sf_dir), report_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "n_repeated_words",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in training sequences of 512 to 8192 tokens."""
    return pack_documents(read_table(spark, sf_dir))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents containing an exact or near duplicate of a benchmark item, and identify it."""
    return flag_contaminated(
        read_table(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, marking the longest as kept."""
    normalized_text = remove_whitespace(text())
    digest = F.sha2(normalized_text, 256).alias("text_sha256")
    docs = read_table(spark, sf_dir)
    groups = find_exact_duplicates(
        docs, digest, content=normalized_text, rank=-F.length(text())
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards in 4 racks, and report its shard with 17 shards."""
    doc_metadata = read_table(spark, sf_dir).select(
        doc_id(),
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    )
    scaled_out_placement = sharding.shard_placement(
        doc_id(), sharding.build_balanced_topology(SHARDS + 1)
    )
    return sharding.assign_shards(
        doc_metadata, sharding.build_balanced_topology(SHARDS)
    ).select(
        *doc_metadata.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        scaled_out_placement["shard"].alias("grown_shard"),
        "region",
        "rack",
    )


def pages_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that appear in over 2% of the documents from the same source."""
    cleaned = remove_boilerplate(read_table(spark, sf_dir))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base PII kinds."""
    docs = read_table(spark, sf_dir)
    detections = detect_pii(docs, fit_detector(generate_synthetic_examples(docs)))

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(_listed(filter_spans_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the global and per-language thresholds."""
    scored = score_toxicity(
        read_table(spark, sf_dir), read_training_labels(spark, sf_dir)
    )
    return scored.select(
        *_prediction_columns(DEFAULT_THRESHOLD), "threshold", "rejected"
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component at Hamming distance <= 2."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return find_near_duplicates(read_table(spark, sf_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the calibrated probability that each document is high quality."""
    scored = score_quality(
        read_table(spark, sf_dir), read_training_labels(spark, sf_dir)
    )
    return scored.select(*_prediction_columns(QUALITY_THRESHOLD))


def near_copy_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match and group embeddings within each label at a cosine similarity threshold of 0.93."""
    return near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each language's top 2000 collocations of 2 to 5 words with a minimum count of 100."""
    return mine_collocations(read_table(spark, sf_dir))


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", held_out(), "score", predicted]


def _listed(spans: Column) -> Column:
    span_strings = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(span_strings, ",")

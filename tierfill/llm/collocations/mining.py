"""Rank frequent phrases by lift: their observed count over the count expected from their parts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierfill.llm.collocations.graph import (
    SLICE_BYTES,
    build_compacted_graph,
    phrase_counts,
)
from tierfill.llm.steps import lookup_join, shuffle_join, materialize_to_scratch
from tierfill.session import temporary_settings

UNKNOWN_LANGUAGE = "und"

_PHRASE_KEYS = ["lang", "phrase"]
# The products can overflow 64 bits, so use decimals to keep them exact.
_SCORE_SQL = """(1000 * CAST(whole.a AS DECIMAL(19)) * CAST(n AS DECIMAL(19)))
    DIV (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(19)))"""


@dataclass(frozen=True)
class MiningConfig:
    """Settings for selecting the ``top`` candidate phrases per language.

    A candidate has 2 to ``max_words`` words and occurs at least ``min_count`` times. It is dropped
    if a longer candidate that contains it accounts for at least ``covered_percent`` of its count.
    """

    max_words: int = 5
    min_count: int = 100
    covered_percent: int = 100
    top: int = 2000

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1 or self.top < 1:
            raise ValueError(
                "Need phrases of at least 2 words, and a positive count and top"
            )


def mine_collocations(
    docs: DataFrame,
    config: MiningConfig = MiningConfig(),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the highest-scoring collocations in ``text`` for each ``lang``.

    ASCII letters are lowercased. Text is split into segments at ``.,;:!?`` and line breaks, and
    into words at spaces and tabs. Occurrences never cross segments and may overlap. The output
    columns are ``lang``, the 1-based ``rank``, ``phrase``, its count ``a``, the counts ``l`` and
    ``r`` of the two parts at its lowest-scoring split (the first on ties), the language's total
    word count ``n``, and ``score = floor(1000 a n / (l r))``. Score ties are broken by descending
    count, then by phrase in byte order.

    A null language maps to ``und``. Null and empty texts contribute no words, duplicate rows are
    each counted, and ids and other columns are ignored. Texts of any length are processed in full,
    one slice at a time, with malformed bytes replaced by U+FFFD. The result is empty if there are
    no documents or no frequent phrases.
    """
    lang = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNKNOWN_LANGUAGE)
    )
    graph = build_compacted_graph(docs, lang, config.max_words, slice_bytes)
    counts = materialize_to_scratch(
        phrase_counts(graph, config.max_words, config.min_count, slice_bytes)
    )
    scored = _score_weakest_split(
        _drop_subsumed_phrases(counts, config.covered_percent), counts
    )
    rank_window = Window.partitionBy("lang").orderBy(
        F.desc("score"), F.desc("a"), "phrase"
    )
    ranked = scored.withColumn("rank", F.row_number().over(rank_window))
    # Push down the window group limit so each task keeps only its local top-k before the shuffle.
    group_limit_conf = {
        "spark.sql.optimizer.windowGroupLimitThreshold": str(config.top)
    }
    with temporary_settings(docs.sparkSession, group_limit_conf):
        top_phrases = materialize_to_scratch(ranked.filter(F.col("rank") <= config.top))
    return top_phrases.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _drop_subsumed_phrases(counts: DataFrame, covered_percent: int) -> DataFrame:
    """Drop candidates if a single left or right extension has ``covered_percent`` of their count.

    Extending a phrase never increases its count, so checking one-word extensions is sufficient.
    """
    subphrase = F.explode(
        F.array(_phrase_prefix(F.col("size") - 1), _phrase_suffix(F.col("size") - 1))
    )
    max_extension_counts = (
        counts.filter("size > 2")
        .select("lang", subphrase.alias("phrase"), "count")
        .groupBy(*_PHRASE_KEYS)
        .agg(F.max("count").alias("longer"))
    )
    candidates = counts.filter("size >= 2").join(
        max_extension_counts, _PHRASE_KEYS, "left"
    )
    return candidates.filter(
        f"longer IS NULL OR 100 * longer < {covered_percent} * count"
    )


def _score_weakest_split(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each candidate by its lowest-scoring split into a prefix and a suffix.

    Both parts are at least as frequent as the candidate, so they are always in ``counts``.
    """
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    )
    subphrases = F.array(
        _phrase_prefix(F.col("cut")), _phrase_suffix(F.col("size") - F.col("cut"))
    )
    full_phrase = F.struct("phrase", F.col("count").alias("a")).alias("whole")
    parts = splits.select(
        "lang", full_phrase, "cut", F.posexplode(subphrases).alias("side", "phrase")
    )
    split_counts = (
        shuffle_join(parts, counts.filter("size > 0"), _PHRASE_KEYS, matches="count")
        .groupBy("lang", "whole", "cut")
        .agg(
            F.expr("max(IF(side = 0, count, 0)) AS l"),
            F.expr("max(IF(side = 1, count, 0)) AS r"),
        )
    )
    word_totals = counts.filter("size = 0").select("lang", F.col("count").alias("n"))
    weakest_split = F.min(F.struct(F.expr(_SCORE_SQL).alias("score"), "cut", "l", "r"))
    return (
        lookup_join(split_counts, word_totals, ["lang"], matches="n")
        .groupBy("lang", "whole", "n")
        .agg(weakest_split.alias("weakest"))
        .select("lang", "whole.*", "n", "weakest.*")
    )


def _phrase_prefix(num_words: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), 1, num_words), " ")


def _phrase_suffix(num_words: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), -num_words, num_words), " ")

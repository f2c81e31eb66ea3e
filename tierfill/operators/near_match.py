"""Fuzzy name matching within edit distance 1, without pairwise comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.session import get_shuffle_partitions

# A pattern is a string plus the position of a single-character wildcard (the gap).
_NO_GAP = "0"
_WITHOUT_CHARACTER = "concat(substr(folded, 1, place - 1), substr(folded, place + 1))"


def fuzzy_match_names(queries: DataFrame, known: DataFrame, column: str) -> DataFrame:
    """Match each distinct name in ``queries`` to a ``known`` name at most one edit away, if any.

    Case and spaces are ignored. The result has the given ``column``, ``suggested_name`` and
    ``edits``. The match with the fewest edits is chosen, with ties broken lexicographically.

    Each name expands to a linear number of patterns, such that two names are within one edit if
    and only if they share a pattern. Known names are deduplicated to the best one per pattern
    before the join, so many similar names cannot cause join fan-out.
    """
    exact = _pattern_hash_expr("folded", _NO_GAP)
    substitution = _pattern_hash_expr(_WITHOUT_CHARACTER, "place")
    known_patterns = (
        _explode_positions(known, column, "length(folded)")
        .selectExpr(f"`{column}`", f"IF(place = 0, {exact}, {substitution}) AS pattern")
        .groupBy("pattern.high", "pattern.low")
        .agg(F.min(column).alias("suggested_name"))
    )
    insertion = _pattern_hash_expr("folded", "place")
    deletion = _pattern_hash_expr(_WITHOUT_CHARACTER, _NO_GAP)
    query_patterns = _explode_positions(
        queries, column, "length(folded) + 1"
    ).selectExpr(
        f"`{column}`",
        "least(place, 1) AS edits",
        f"""inline(CASE
            WHEN place = 0 THEN array({exact})
            WHEN place > length(folded) THEN array({insertion})
            ELSE array({insertion}, {deletion}, {substitution})
        END)""",
    )
    return (
        query_patterns.join(known_patterns.hint("merge"), ["high", "low"])
        .groupBy(column)
        .agg(F.min(F.struct("edits", "suggested_name")).alias("best"))
        .select(column, "best.suggested_name", "best.edits")
    )


def _explode_positions(
    names: DataFrame, column: str, max_position_expr: str
) -> DataFrame:
    # Repartition explicitly: Spark sizes partitions and broadcasts from the input names, which are
    # far smaller than the exploded patterns.
    num_partitions = get_shuffle_partitions(names.sparkSession)
    return (
        names.select(column)
        .dropna()
        .distinct()
        .selectExpr("*", f"replace(lower(`{column}`), ' ') AS folded")
        .repartition(num_partitions, F.xxhash64(column))
        .selectExpr("*", f"explode(sequence(0, {max_position_expr})) AS place")
    )


def _pattern_hash_expr(text: str, gap: str) -> str:
    """Build SQL that hashes a pattern to 128 bits, so its size is independent of name length."""
    return (
        f"struct(xxhash64(1, {gap}, {text}) AS high, xxhash64(2, {gap}, {text}) AS low)"
    )

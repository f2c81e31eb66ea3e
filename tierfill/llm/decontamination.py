"""Finding benchmark items inside documents, with built-in functions alone.

An item is compared with windows of a document that have as many words as it has:

1. Windows that hold too few benchmark shingles to match any item are ruled out. This bound is
   exact, and spares fingerprinting every window of every size. Places without such a shingle are
   dropped in the scan, so they are never shuffled, even for a large benchmark.
2. Each distinct window that is left gets the SimHash of its words, and a multi-index over blocks
   of its bits returns every item of its size within the Hamming radius.
3. The weighted Jaccard similarity of the shingles themselves decides.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierfill.llm.corpus import document_key, sanitized_text, exclude_documents
from tierfill.llm.steps import (
    lookup_join,
    split_by_bloom_filter,
    shuffle_join,
    sparse_lookup_join,
    materialize_to_scratch,
)
from tierfill.operators.joins import union_all

_FINGERPRINT_BITS = 64
# Weights are whole numbers, so that their sums do not depend on the order of the terms.
_WEIGHT_SCALE = 1000
# Edits are forgiven only down to this similarity, at which half of the weight is still shared.
_MIN_SIMILARITY = 1 / 3


@dataclass(frozen=True)
class MatchConfig:
    """When a window counts as a copy of an item.

    It must reach the ``threshold``. But one changed, added or dropped word breaks ``shingle_words``
    shingles, which takes a short item far below that. So an item's threshold is lowered to what
    ``edits`` such changes leave, unless they would take half of its weight. They flip about 4 to 8
    of the 64 bits, and the default radius lies beyond.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    edits: int = 1
    radius: int = 11
    blocks: int = 6

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 2 <= self.blocks <= _FINGERPRINT_BITS
            and self.shingle_words > 0
        ):
            raise ValueError(
                "Need a threshold in (0, 1], 2 to 64 blocks and a word per shingle"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The windows of ``docs`` that copy an item of ``benchmark`` (``item_id``, ``text``).

    The columns are the key ``doc``, ``item_id``, the window's ``first_word`` and ``n_words``, the
    Hamming ``distance`` and the ``similarity``. Words are runs of letters and digits in lower
    case. Windows start at every word; a document shorter than the item is one window. A shingle
    counts as often as it occurs, and weighs less the more items share it, as question templates
    do. An item shorter than a shingle must occur exactly, and one without words matches nothing.
    Repeated documents and items are reported once.
    """
    items = (
        benchmark.select(
            F.col("item_id").cast("long"), _tokenize(sanitized_text()).alias("words")
        )
        .filter(F.size("words") > 0)
        .distinct()
    )
    owner = F.struct(
        "item_id", F.xxhash64("words").alias("digest"), F.size("words").alias("size")
    )
    items = materialize_to_scratch(items.select(owner.alias("owner"), "words"))
    shingles = materialize_to_scratch(_shingle_counts(items, matching))
    weights = materialize_to_scratch(
        shingles.groupBy("shingle").agg(
            F.ceil(_WEIGHT_SCALE / (1 + F.log(F.count("*")))).alias("weight")
        )
    )
    item_bags = _build_weighted_bags(items, weights, matching)
    item_bags = materialize_to_scratch(
        item_bags.withColumn("threshold", _item_threshold(matching))
    )

    hits = _find_shingle_hits(
        docs, _build_shingle_index(shingles, weights, item_bags), matching
    )
    windows = materialize_to_scratch(
        _window_words(
            docs, materialize_to_scratch(_find_candidate_starts(hits, matching))
        )
    )
    distinct = materialize_to_scratch(
        windows.groupBy("owner", "words").agg(F.count("*").alias("copies"))
    )
    candidates = materialize_to_scratch(
        hamming_join(
            _compute_fingerprints(distinct), _compute_fingerprints(items), matching
        )
    )
    bags = _build_weighted_bags(
        materialize_to_scratch(distinct.join(candidates, "owner", "left_semi")),
        weights,
        matching,
    )
    item_bags = item_bags.selectExpr("owner AS item", "bag AS item_bag", "threshold")
    verified = materialize_to_scratch(
        lookup_join(candidates.join(bags, "owner"), item_bags, ["item"])
        .withColumn("similarity", _weighted_jaccard(F.col("bag"), F.col("item_bag")))
        .filter("similarity >= threshold")
        .select("owner", "copies", "item.item_id", "distance", "similarity")
    )
    return shuffle_join(windows, verified, ["owner"], matches="copies").selectExpr(
        "doc",
        "item_id",
        "start AS first_word",
        "owner.size AS n_words",
        "distance",
        "similarity",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """One row per input row: ``doc_id``, ``contaminated`` and the ``n_items`` that it holds.

    ``item_id`` and ``similarity`` are of the closest item, the smallest id among equals, or null.
    Null and empty texts are clean, as is everything if the benchmark is empty. Texts are searched
    to their end, however long. Other columns are ignored. No documents give no rows.
    """
    closest = F.struct((-F.col("similarity")).alias("rank"), "item_id")
    findings = materialize_to_scratch(
        find_leaks(docs, benchmark, matching)
        .groupBy("doc", "item_id")
        .agg(F.max("similarity").alias("similarity"))
        .groupBy("doc")
        .agg(F.count("*").alias("n_items"), F.min(closest).alias("closest"))
    )
    return shuffle_join(docs.select(document_key()), findings, ["doc"], "left").select(
        "doc.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "closest.item_id",
        (-F.col("closest.rank")).alias("similarity"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows of ``docs``, unchanged, that :func:`flag_contaminated` finds clean."""
    return exclude_documents(
        docs,
        materialize_to_scratch(
            find_leaks(docs, benchmark, matching).select("doc").distinct()
        ),
    )


def hamming_join(
    windows: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Pair ``windows`` with each ``item`` of their size at a ``distance`` within the radius.

    Both tables have a ``fingerprint`` and an ``owner`` with a ``size``. If ``radius`` bits differ,
    then some block differs in at most ``radius // blocks``. The index lists every item under all
    values that near to each of its blocks, so looking up a window's own blocks misses nothing.
    A pair is reported by the first block that finds it.
    """
    slack = matching.radius // matching.blocks
    edges = [
        block * _FINGERPRINT_BITS // matching.blocks
        for block in range(matching.blocks + 1)
    ]

    def blocks_of(bits: Column) -> Column:
        return F.array(
            *(
                F.shiftrightunsigned(bits, low).bitwiseAND(2 ** (high - low) - 1)
                for low, high in pairwise(edges)
            )
        )

    flips = F.array(
        *(F.lit(_bit_flip_masks(high - low, slack)) for low, high in pairwise(edges))
    )
    own_blocks = F.posexplode(blocks_of(F.col("fingerprint"))).alias("block", "value")
    index = materialize_to_scratch(
        items.select("owner", "fingerprint", own_blocks)
        .withColumn("flip", F.explode(flips[F.col("block")]))
        .select(
            "owner.size",
            "block",
            F.col("value").bitwiseXOR(F.col("flip")).alias("value"),
            F.col("owner").alias("item"),
            F.col("fingerprint").alias("item_fingerprint"),
        )
    )
    probes = windows.select("*", "owner.size", own_blocks)
    differing = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    near = F.transform(blocks_of(differing), lambda block: F.bit_count(block) <= slack)
    return (
        lookup_join(probes, index, ["size", "block", "value"])
        .filter(F.bit_count(differing) <= matching.radius)
        .filter(F.array_position(near, True) == F.col("block") + 1)
        .select(*windows.columns, "item", F.bit_count(differing).alias("distance"))
    )


def _bit_flip_masks(bits: int, at_most: int) -> list[int]:
    """All masks of ``bits`` bits in which ``at_most`` are set."""
    powers = [2**bit for bit in range(bits)]
    return [
        sum(chosen)
        for size in range(at_most + 1)
        for chosen in combinations(powers, size)
    ]


def _tokenize(value: Column) -> Column:
    return F.regexp_extract_all(F.lower(value), F.lit(r"[\p{L}\p{N}]+"), 0)


def _explode_shingles(matching: MatchConfig) -> Column:
    width = matching.shingle_words
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    shingles = F.transform(
        starts, lambda at: F.array_join(F.slice("words", at, width), " ")
    )
    return F.explode(shingles).alias("shingle")


def _shingle_counts(passages: DataFrame, matching: MatchConfig) -> DataFrame:
    """How often each ``shingle`` occurs in the ``words`` of each ``owner``."""
    # Words are shuffled before they multiply into shingles, which then stay where they are.
    occurrences = passages.repartition("owner").select(
        "owner", _explode_shingles(matching)
    )
    return occurrences.groupBy("owner", "shingle").count()


def _compute_fingerprints(passages: DataFrame) -> DataFrame:
    """``passages`` with the SimHash of their distinct ``words`` in the place of those."""
    majorities = (
        f"shiftleft(bigint(2 * sum(getbit(hash, {bit})) > count(*)), {bit})"
        for bit in range(_FINGERPRINT_BITS)
    )
    return (
        passages.repartition("owner")
        .withColumn("word", F.explode(F.array_distinct("words")))
        .withColumn("hash", F.xxhash64("word"))
        .groupBy(*passages.drop("words").columns)
        .agg(F.expr(" | ".join(majorities)).alias("fingerprint"))
    )


def _build_weighted_bags(
    passages: DataFrame, weights: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Each ``owner``'s ``bag`` of weights by shingle, and their ``total``."""
    known, _ = split_by_bloom_filter(
        passages.select(_explode_shingles(matching)), weights, ["shingle"]
    )
    uses = materialize_to_scratch(
        known.groupBy("shingle")
        .agg(F.count("*").alias("uses"))
        .join(weights, "shingle")
    )
    weight = F.col("count") * F.coalesce("weight", F.lit(_WEIGHT_SCALE))
    return (
        lookup_join(
            _shingle_counts(passages, matching),
            uses,
            ["shingle"],
            "left",
            matches="uses",
        )
        .withColumn("weight", weight)
        .groupBy("owner")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("shingle", "weight"))).alias(
                "bag"
            ),
            F.sum("weight").alias("total"),
        )
    )


def _item_threshold(matching: MatchConfig) -> Column:
    broken = matching.edits * matching.shingle_words * _WEIGHT_SCALE
    edited = (F.col("total") - broken) / (F.col("total") + broken)
    return F.least(F.lit(matching.threshold), F.when(edited > _MIN_SIMILARITY, edited))


def _build_shingle_index(
    shingles: DataFrame, weights: DataFrame, bags: DataFrame
) -> DataFrame:
    """The most that a shingle weighs in an item of each ``size``, and the least that one ``needs``.

    The similarity is at most the weight that a window shares with an item over the item's own.
    """
    # Rounding down keeps the bound on the safe side of the verification's floating point.
    needs = bags.groupBy("owner.size").agg(
        F.expr("min(floor(threshold * total)) AS needs")
    )
    return materialize_to_scratch(
        shingles.groupBy("owner.size", "shingle")
        .agg(F.max("count").alias("most"))
        .join(weights, "shingle")
        .join(needs, "size")
        .selectExpr(
            "xxhash64(split(shingle, ' ')) hash",
            "size",
            "most * weight weight",
            "needs",
        )
    )


def _find_shingle_hits(
    docs: DataFrame, known: DataFrame, matching: MatchConfig
) -> DataFrame:
    """The word ``at`` which each ``known`` shingle starts in each ``doc``."""
    widths = (
        known.select(F.least("size", F.lit(matching.shingle_words)))
        .distinct()
        .collect()
    )
    split = docs.select(document_key(), _tokenize(sanitized_text()).alias("words"))

    def hashes(width: int) -> DataFrame:
        last = F.size("words") - width
        places = split.withColumn(
            "at", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))
        )
        shingle = (F.col("words")[F.col("at") + word] for word in range(width))
        return places.select("doc", "at", F.xxhash64(*shingle).alias("hash"))

    everywhere = union_all(
        hashes(width) for (width,) in widths or [(matching.shingle_words,)]
    )
    return sparse_lookup_join(everywhere, known, ["hash"], count_matches=True)


def _find_candidate_starts(hits: DataFrame, matching: MatchConfig) -> DataFrame:
    """For each ``doc``, the ``ranges`` of starts whose window has hits of the weight it needs.

    A hit adds its weight to the windows that hold it but no earlier hit of the same shingle. Those
    start in one range, so a running sum over the ends of all ranges weighs every window.
    """
    shingles = F.greatest(F.col("size") - matching.shingle_words + 1, F.lit(1))
    same_shingle = Window.partitionBy("doc", "size", "hash").orderBy("at")
    first = (
        F.greatest(F.lag("at", 1, -1).over(same_shingle), F.col("at") - shingles) + 1
    )
    in_order = Window.partitionBy("doc", "size").orderBy("start")
    ends = "stack(2, first, weight, at + 1, -weight) AS (start, change)"
    return (
        hits.repartition("doc")
        .withColumn("first", first)
        .selectExpr("doc", "size", "needs", ends)
        .groupBy("doc", "size", "needs", "start")
        .agg(F.sum("change").alias("change"))
        .filter("change <> 0")
        .withColumn("held", F.sum("change").over(in_order))
        .withColumn("stop", F.lead("start").over(in_order))
        .filter("held > 0 AND held >= needs")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("start", "stop", "size")).alias("ranges"))
    )


def _window_words(docs: DataFrame, possible: DataFrame) -> DataFrame:
    """The ``words`` of each possible window, and an ``owner`` that equal windows share."""
    texts = sparse_lookup_join(docs.select(document_key(), "text"), possible, ["doc"])
    name = F.unhex(F.md5(F.array_join("words", " "))).alias("name")
    return (
        texts.dropDuplicates(["doc"])
        .select("doc", "ranges", _tokenize(sanitized_text()).alias("words"))
        .select("doc", "words", F.inline("ranges"))
        .withColumn("start", F.expr("explode(sequence(start, stop - 1))"))
        .filter(F.col("start") <= F.greatest(F.size("words") - F.col("size"), F.lit(0)))
        .withColumn("words", F.slice("words", F.col("start") + 1, F.col("size")))
        .select("doc", "start", F.struct(name, "size").alias("owner"), "words")
    )


def _weighted_jaccard(left: Column, right: Column) -> Column:
    both = F.map_values(
        F.map_zip_with(
            left,
            right,
            lambda _, one, other: F.struct(
                F.least(F.zeroifnull(one), F.zeroifnull(other)).alias("shared"),
                F.greatest(one, other).alias("either"),
            ),
        )
    )
    return _array_sum(both["shared"]) / _array_sum(both["either"])


def _array_sum(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0).cast("long"), lambda so_far, value: so_far + value
    )

"""Removal of boilerplate lines repeated across a site's pages, such as menus and footers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfill.llm.corpus import text, unpack_row, row_struct
from tierfill.llm.steps import lookup_join, sparse_lookup_join, materialize_to_scratch

BOILERPLATE_RATIO = 0.02
# On a small site every line exceeds the ratio, so also require a minimum page count.
MIN_PAGES = 3


def extract_host(source: Column) -> Column:
    """Extract the lowercase host of a URL. Non-URL values are used as the site name as is."""
    source = source.cast("string")
    return F.coalesce(
        F.lower(F.try_parse_url(source, F.lit("HOST"))), source, F.lit("")
    )


def find_boilerplate_lines(
    docs: DataFrame,
    host: Column,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies: bool = True,
) -> DataFrame:
    """Find lines that appear on more than ``ratio`` of a host's pages and at least ``min_pages``.

    Returns ``host``, ``line`` (a 64-bit hash), and the counts ``pages`` and ``host_pages``.
    Both counts use map-side partial aggregation, so skewed hosts or lines need no special handling.
    If ``count_copies`` is false, a host's pages with identical text count once. This prevents an
    article from being classified as boilerplate just because the site has many copies of it.
    """
    pages = docs.select(host.alias("host"), text().alias("text"))
    pages = pages.select(
        "host", F.xxhash64("text").alias("page"), _lines("text").alias("lines")
    )
    page_count = F.count("*") if count_copies else F.count_distinct("page")
    host_totals = materialize_to_scratch(
        pages.groupBy("host").agg(page_count.alias("host_pages"))
    )
    distinct_lines = F.array_distinct(F.transform("lines", _line_hash))
    line_counts = (
        pages.select("host", "page", F.explode(distinct_lines).alias("line"))
        .filter(F.col("line").isNotNull())
        .groupBy("host", "line")
        .agg(page_count.alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    line_stats = lookup_join(line_counts, host_totals, ["host"], matches="host_pages")
    return line_stats.filter(F.col("pages") / F.col("host_pages") > ratio)


def remove_boilerplate(
    docs: DataFrame,
    source: str = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies: bool = True,
) -> DataFrame:
    """Remove the lines found by :func:`find_boilerplate_lines` for each site in ``source``.

    Returns all rows and columns, with the cleaned ``text``, the original line count ``n_lines`` and
    ``n_dropped``. Lines are split on line feeds and trimmed for comparison. A line counts once per
    page and must strictly exceed the ratio to be removed. Blank lines are always kept.
    Duplicate rows are separate pages, and pages without a source form one site. Null text stays
    null and, like empty text, has zero lines. A page containing only boilerplate becomes empty.
    Texts are processed without truncation. Empty input returns no rows.

    Each site's boilerplate is one sorted array, at most ``1 / ratio`` times as long as its average
    page. Pages are not shuffled as long as these arrays can be broadcast.
    """
    host = extract_host(F.col(source))
    host_boilerplate = materialize_to_scratch(
        find_boilerplate_lines(docs, host, ratio, min_pages, count_copies)
        .groupBy("host", "host_pages")
        .agg(F.sort_array(F.collect_list("line")).alias("boilerplate"))
    )
    pages = docs.select(row_struct(), host.alias("host"))
    retained_lines = F.filter(
        "lines",
        lambda line: ~_is_in_sorted_array(_line_hash(line), F.col("boilerplate")),
    )
    annotated_pages = (
        sparse_lookup_join(
            pages, host_boilerplate, ["host"], "left", matches="host_pages"
        )
        .withColumn("lines", _lines("row.text"))
        .withColumn("staying", retained_lines)
    )
    n_dropped = F.array_size("lines") - F.array_size("staying")
    return unpack_row(
        annotated_pages,
        text=F.when(n_dropped > 0, F.array_join("staying", "\n")).otherwise(
            F.col("row.text")
        ),
        n_lines=F.when(F.col("row.text") != "", F.size("lines"))
        .otherwise(0)
        .cast("long"),
        n_dropped=F.coalesce(n_dropped, F.lit(0)).cast("long"),
    )


def _is_in_sorted_array(value: Column, sorted_array: Column) -> Column:
    """Test membership by binary search. Returns false if the value or the array is null."""

    def advance(state: Column, bit: Column) -> Column:
        next_idx = state["at"] + F.pow(2, bit).cast("int")
        can_advance = F.get(sorted_array, next_idx) <= state["value"]
        return F.when(can_advance, state.withField("at", next_idx)).otherwise(state)

    bits = F.sequence(F.floor(F.log2(F.array_size(sorted_array))), F.lit(0))
    initial_state = F.struct(value.alias("value"), F.lit(0).alias("at"))
    found = F.aggregate(
        bits,
        initial_state,
        advance,
        lambda state: sorted_array[state["at"]] == state["value"],
    )
    return found.eqNullSafe(True)


def _lines(text_col: str) -> Column:
    return F.split(text_col, "\n")


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    content = F.btrim(line, F.lit(" \t\r\v\f"))
    return F.when(content != "", F.xxhash64(content))

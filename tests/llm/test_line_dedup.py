"""Test per-site line dedup on worked examples and against a Python reference."""

from collections import Counter
from random import Random

import pytest

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.texts import documents, make_edge_case_rows
from tierfill.llm.line_dedup import remove_boilerplate

PAGES = [
    (1, "menu\none\n\nhalf", "https://A.example/1"),
    (2, "two\n menu \r\nmenu\n\nhalf", "http://a.example/2?x"),
    (3, "menu", "http://a.example/3"),
    (4, None, "http://a.example/4"),
    (5, "menu\nmenu\nmenu", "b"),
    (6, "footer\nsix", None),
    (6, "footer\nsix", None),
    (6, "footer\nsix", "b"),
    (None, "\nfooter\n", None),
    (None, "", None),
]
EXPECTED_PAGES = [
    (1, "one\n\nhalf", 4, 1),
    (2, "two\n\nhalf", 5, 2),
    (3, "", 1, 1),
    (4, None, 0, 0),
    (5, "menu\nmenu\nmenu", 3, 0),
    (6, "six", 2, 1),
    (6, "six", 2, 1),
    (6, "footer\nsix", 2, 0),
    (None, "\n", 3, 1),
    (None, "", 0, 0),
]


@pytest.mark.parametrize("large", [False, True])
def test_removes_line_only_from_sites_where_it_exceeds_ratio(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    cleaned_df = remove_boilerplate(documents(spark, PAGES * 3), ratio=0.5, min_pages=2)
    assert_same_rows(
        collect_sorted_rows(cleaned_df, "doc_id", "text", "n_lines", "n_dropped"),
        EXPECTED_PAGES * 3,
    )


def test_preserves_infrequent_lines_and_other_columns(spark):
    docs_df = documents(spark, make_edge_case_rows())
    cleaned_df = remove_boilerplate(docs_df)
    assert cleaned_df.columns == [*docs_df.columns, "n_lines", "n_dropped"]
    assert collect_sorted_rows(
        cleaned_df.drop("n_lines", "n_dropped")
    ) == collect_sorted_rows(docs_df)


def test_handles_pages_with_many_lines(spark):
    boilerplate = "\n".join(f"line {i}" for i in range(50_000))
    docs_df = documents(spark, [(i, f"{boilerplate}\nown {i}") for i in range(3)])
    expected = [(f"own {i}", 50_000) for i in range(3)]
    assert (
        collect_sorted_rows(remove_boilerplate(docs_df), "text", "n_dropped")
        == expected
    )


@pytest.mark.parametrize("count_copies", [True, False])
def test_matches_python_reference_on_random_sites(spark, count_copies):
    def get_line_keys(page, site):
        return {(site, line.strip()) for line in page.split("\n")}

    rng = Random(6)
    lines = [f"{pad}line {i}" for i in range(60) for pad in ("", "\t")] + ["", " "]
    pages = [
        ("\n".join(rng.choices(lines, range(len(lines)), k=rng.randrange(9))), site)
        for site in rng.choices(["a", "b", "c", None], [20, 5, 1, 3], k=400)
    ]
    pages += pages[:5] * 30
    counted_pages = pages if count_copies else set(pages)
    expected = []
    pages_per_site = Counter(site for _, site in counted_pages)
    line_counts = Counter(
        key for page, site in counted_pages for key in get_line_keys(page, site)
    )
    boilerplate_keys = {
        key
        for key, n in line_counts.items()
        if key[1] and n >= 3 and n / pages_per_site[key[0]] > 0.08
    }
    for page, site in pages:
        expected.append(
            "\n".join(
                x for x in page.split("\n") if (site, x.strip()) not in boilerplate_keys
            )
        )
    docs_df = documents(spark, [(i, *page) for i, page in enumerate(pages)])
    cleaned_df = remove_boilerplate(docs_df, ratio=0.08, count_copies=count_copies)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def test_no_documents(spark):
    assert remove_boilerplate(documents(spark, [])).collect() == []

"""Test column expressions against Python's date handling, arithmetic and csv module."""

import csv
import io
import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from tests.comparing import sort_rows, collect_sorted_rows
from tierfill.functions import csv_lines, dates, units
from tierfill.sources.schemas import MASTER


def test_week_labels_match_iso_calendar(make):
    days = [date(1968, 12, 1) + timedelta(days=n) for n in range(0, 22_000, 3)]
    labels_df = make.table("day date", zip(days)).select(
        "day", dates.iso_week("day"), dates.week_label(dates.week_index("day"))
    )
    assert collect_sorted_rows(labels_df) == [
        (day, f"{day:%G-W%V}", f"{day:%G-W%V}") for day in days
    ]


def test_parse_date_accepts_only_valid_dates_in_supported_formats(make):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "1/9/26": date(2026, 1, 9),
        "12/31/99": date(2099, 12, 31),
    }
    invalid = [
        "2026-02-29",
        "2026-1-9",
        "0000-01-01",
        "1/9/2026",
        "13/1/26",
        "1/9/26\n",
        " ",
        None,
    ]
    parsed_df = make.table("text string", zip([*valid, *invalid])).select(
        "text", dates.parse_date("text")
    )
    assert dict(collect_sorted_rows(parsed_df)) == {**valid, **dict.fromkeys(invalid)}


def test_percent_of_is_exact_and_rounds_down(make):
    pairs = [
        (amount, pct)
        for amount in (-101, -1, 0, 7, 2**62 + 1)
        for pct in (0, 33, 100, 199)
    ]
    df = make.table("amount long, pct int", [*pairs, (7, None), (7, -5)])
    expected = [(amount, pct, amount * pct // 100) for amount, pct in pairs]
    assert collect_sorted_rows(
        df.select("*", units.percent_of("amount", "pct"))
    ) == sort_rows([*expected, (7, None, 7), (7, -5, 0)])


def test_valid_csv_lines_round_trip(make):
    rng = random.Random(2)
    # Generate text from characters that CSV parsers treat specially.
    alphabet = [*'"",, \\#\r\t\0\'a', "é", "\ufeff", "\uffff", "\U0001f600"]
    rows = []
    for _ in range(3000):
        name, segment = (
            "".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in "12"
        )
        priority = rng.choice([None, -(2**31), 7])
        line = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(line, quoting=quoting, lineterminator="").writerow(
            [name, priority, segment]
        )
        rows.append((line.getvalue(), name or None, priority, segment or None))
    rows.append(('"' + 'a""' * 50_000 + '",+01,a\rb', 'a"' * 50_000, 1, "a\rb"))
    line = F.col("line")
    lines_df = make.table("line string", [row[:1] for row in rows])
    fields = csv_lines.cast_fields(csv_lines.split_fields(line), MASTER)
    parsed_df = lines_df.filter(csv_lines.is_valid_record(line, MASTER)).select(
        line, *fields
    )
    assert collect_sorted_rows(parsed_df) == sort_rows(rows)


def test_malformed_csv_lines_are_rejected(make):
    # Synthetic cases: wrong field counts, stray quotes, and malformed or out-of-range integers.
    malformed = [
        "",
        "a,1",
        "a,1,b,",
        '"a,1,b',
        'a"b,1,c',
        '"a"b,1,c',
        ' "a",1,b',
        'a,"1,b',
        'a,1",b',
    ]
    malformed += [
        f"a,{number},b" for number in ("1 ", "1.0", "1e2", "+", "٣", 2**31, "Priority")
    ]
    lines_df = make.table("line string", zip(malformed))
    rejected_df = lines_df.filter(~csv_lines.is_valid_record(F.col("line"), MASTER))
    assert collect_sorted_rows(rejected_df) == sort_rows(zip(malformed))

"""Tests for number, date and duration parsing, and for label formatting."""

from __future__ import annotations

from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.support import plain_files
from viewledger.functions import cells, labels

MARCH_4 = date(2024, 3, 4)
LARGEST, SMALLEST = 2**63 - 1, -(2**63)

# Each case holds a parser, valid inputs with their expected values, and synthetic invalid inputs that must return null.
PARSER_CASES = [
    (
        cells.number,
        {
            "-3": -3.0,
            "007": 7.0,
            " 2 ": 2.0,
            "+6": 6.0,
            "1.5": 1.5,
            "1e3": 1000.0,
            "25E-1": 2.5,
        },
        [
            "",
            " ",
            "1,204",
            "NaN",
            "Infinity",
            "4d",
            "1f",
            "0x10",
            ".5",
            "5.",
            "1e999",
            "\t2",
            "2\n",
            "٣",
        ],
    ),
    (
        cells.whole_number,
        {
            "12.0": 12,
            " 7 ": 7,
            "1e3": 1000,
            "250e-1": 25,
            "0e99": 0,
            str(LARGEST): LARGEST,
            str(SMALLEST): SMALLEST,
        },
        [
            "2.5",
            "25e-1",
            "12abc",
            str(LARGEST + 1),
            "1e19",
            "1.0000000000000000000001",
            "1e-400",
        ],
    ),
    (cells.integer, {"12": 12, " -3 ": -3}, ["12.0", "1e3", "9" * 20]),
    (
        cells.exact_day,
        {"2024-03-04": MARCH_4, "0001-01-01": date.min, "9999-12-31": date.max},
        [
            "Total",
            "2024-02-30",
            "2024-3-4",
            "2024-03",
            " 2024-03-04",
            "2024-03-04 08:00:00",
            "0000-01-01",
        ],
    ),
    (
        cells.iso_day,
        dict.fromkeys(
            [
                "2024-03-04",
                "2024-03-04 08:00:00",
                "2024-03-04T08:00:00",
                "2024/03/04",
                "20240304",
            ],
            MARCH_4,
        ),
        [
            "2024/0304",
            "20240230",
            "2024-03-04 08:00",
            "2024/03/04 08:00:00",
            "Mar 4, 2024",
        ],
    ),
    (
        cells.named_day,
        dict.fromkeys(["Mar 4, 2024", "MAR 04, 2024", "mar 4, 2024"], MARCH_4),
        [
            "Draft",
            "March 4, 2024",
            "Feb 30, 2024",
            "Mrz 4, 2024",
            "Mar 0, 2024",
            "Mar 4, 24",
            "Mar 4, 2024 ",
        ],
    ),
    (
        cells.clock_seconds,
        {"0:00:26": 26, "100:59:59": 363_599},
        ["5:47", "--", "0:61:00", "1000:00:00", " 0:00:26"],
    ),
]


def apply_to_values(spark, function, values, data_type="string") -> dict:
    df = spark.createDataFrame([[value] for value in values], f"value {data_type}")
    return dict(df.select("value", function(col("value"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    PARSER_CASES,
    ids=[case[0].__name__ for case in PARSER_CASES],
)
def test_parser_accepts_only_its_own_format(
    spark, set_conf, ansi, reader, readable, unreadable
):
    set_conf("spark.sql.ansi.enabled", ansi)
    expected = {**readable, **dict.fromkeys([*unreadable, None])}
    assert apply_to_values(spark, reader, expected) == expected


def test_numeric_parsers_match_reference_implementation(spark):
    rng = Random(0)
    inputs = {
        "".join(rng.choices("0001259..ee-+ ", k=rng.randint(1, 7))) for _ in range(5000)
    }
    assert apply_to_values(spark, cells.number, inputs) == {
        text: plain_files.number(text) for text in inputs
    }
    assert apply_to_values(spark, cells.whole_number, inputs) == {
        text: plain_files.whole(text) for text in inputs
    }


def test_value_labels_round_half_even_on_the_exact_value(spark):
    expected = {
        1234.5: "1,234",
        1235.5: "1,236",
        911.85: "911.9",
        0.25: "0.2",
        0.35: "0.3",
        12.0: "12",
    }
    assert apply_to_values(spark, labels.value_label, expected, "double") == expected


def test_value_labels_below_1000_use_thousands_separator_only_with_decimals(spark):
    expected = {999.96: "1,000.0", -1234.5: "-1,234.5", -1234.0: "-1234"}
    assert apply_to_values(spark, labels.value_label, expected, "double") == expected


def test_percent_labels_round_half_even(spark):
    expected = {0.505: "50%", 0.025: "2%", 0.375: "38%", -0.001: "0%", 12.5: "1250%"}
    assert apply_to_values(spark, labels.percent_label, expected, "double") == expected


def test_day_label(spark):
    assert apply_to_values(spark, labels.day_label, [MARCH_4], "date") == {
        MARCH_4: "Mar 04, 2024"
    }


def test_short_title(spark):
    expected = {
        "Show | Episode 1: Ai: Tides": "AI: Tides",
        "Show:\N{NO-BREAK SPACE} Tides\n": "Tides",
        " no colon ": " no colon ",
        "Ends with:": "",
        "Ai Ai (Ai) Aid Ai_ Ai1 éAi 𝒜Ai ai": "AI AI (AI) Aid Ai_ Ai1 éAi 𝒜Ai ai",
        None: None,
    }
    assert apply_to_values(spark, labels.short_title, expected) == expected

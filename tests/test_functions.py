"""Tests for column expressions, using Python's string, date and number handling as the reference.

The malformed values in this module are synthetic.
"""

import re
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import array, col, transform

from labstrata import dialect
from labstrata.functions import lines
from labstrata.functions.dates import parse_day, utc_day, utc_midnight, week_start
from labstrata.functions.hashing import fingerprint
from labstrata.functions.numbers import (
    age_in,
    exact_mean,
    parse_limit,
    parse_number,
    parse_range,
)
from labstrata.functions.text import (
    clean_text,
    fold_accents,
    has_words,
    is_qualitative,
    mask_placeholder,
)
from tests.builders import df_from_columns, df_from_rows

# Covers every whitespace character and excludes letters that are newer than Java's Unicode tables.
CHARACTERS = [
    chr(code_point)
    for code_point in range(0x3100)
    if not 0x1C80 <= code_point < 0x1CC0 and code_point != 0x2C2F
]


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression and maps each input to its result."""

    def evaluate_expression(expression_fn, values):
        result_df = df_from_columns(spark, text=list(values)).select(
            "text", expression_fn(col("text")).alias("value")
        )
        return {row["text"]: row["value"] for row in result_df.toArrow().to_pylist()}

    return evaluate_expression


def test_clean_text_matches_python_for_every_character(evaluate):
    texts = [
        f"{character}A{character}{character}b{character}" for character in CHARACTERS
    ] + CHARACTERS
    assert evaluate(clean_text, texts) == {
        text: re.sub(r"\s+", " ", text.lower()).strip() for text in texts
    }


def test_clean_text_distinguishes_empty_from_whitespace_only(evaluate):
    expected = {
        None: None,
        "": None,
        "   ": "",
        "\t\xa0\x1c": "",
        "13,4": "13,4",
        "13\n": "13",
        "2E3": "2e3",
    }
    assert evaluate(clean_text, expected) == expected


def test_has_words_is_false_only_for_null_or_blank_text(evaluate):
    texts = ["", *CHARACTERS, *(" " + character for character in CHARACTERS)]
    assert evaluate(has_words, [None, *texts]) == {None: False} | {
        text: bool(text.split()) for text in texts
    }


def test_is_qualitative_accepts_only_allowed_letters_signs_and_whitespace(evaluate):
    accepted = {
        text
        for text, is_match in evaluate(is_qualitative, CHARACTERS).items()
        if is_match
    }
    letters_and_whitespace = {
        text
        for text in CHARACTERS
        if text.isspace() or text.isascii() and text.isalpha()
    }
    assert accepted == letters_and_whitespace | set("áéíóúãõç-+*~")


def test_is_qualitative_requires_full_string_match(evaluate):
    expected = dict.fromkeys(["não detectado", "++", "neg\n", "palavra " * 5000], True)
    expected |= dict.fromkeys(
        ["", "ausência", "2+", "na\u0303o", "a\n1", "a" * 40000 + "."], False
    )
    assert evaluate(is_qualitative, expected) == expected


def test_mask_placeholder_replaces_all_occurrences_left_to_right(evaluate):
    expected = {
        "MMMMM": "HIDENM",
        "xMMMMyMMMMMMMM": "xHIDENyHIDENHIDEN",
        "mmmm": "mmmm",
        "": "",
        None: None,
    }
    assert (
        evaluate(lambda text: mask_placeholder(text, "MMMM", "HIDEN"), expected)
        == expected
    )


def test_fold_accents_handles_composed_and_decomposed_forms(evaluate):
    assert set(evaluate(fold_accents, ["não", "na\u0303o", "nao\u200b"]).values()) == {
        "nao"
    }


def test_parse_day_accepts_valid_dates_and_rejects_invalid_ones(evaluate):
    valid_dates = [date(2023, 1, 1) + timedelta(offset) for offset in range(731)]
    dates_by_ymd = {(day.year, day.month, day.day): day for day in valid_dates}
    expected = {
        text: dates_by_ymd.get((year, month, day))
        for year in (2023, 2024)
        for month in range(14)
        for day in range(33)
        for text in (f"{day:02}/{month:02}/{year}", f"{year}-{month:02}-{day:02}")
    }
    expected |= dict.fromkeys(
        [None, "", "0000-01-01", "04/06/202", "1/7/2024", "2024-7-1", "2024"]
    )
    expected |= dict.fromkeys([" 2024-07-01", "2024-07-01\n", "2024-07-01 8:15"])
    assert evaluate(parse_day, expected) == expected


def test_date_arithmetic_is_independent_of_session_time_zone(evaluate, configure):
    configure("spark.sql.session.timeZone", "America/Santiago")
    sunday = date(2024, 9, 8)
    monday = date(2024, 9, 9)
    assert evaluate(week_start, [sunday, monday]) == {
        sunday: date(2024, 9, 2),
        monday: monday,
    }
    dates = [sunday, date(1969, 12, 31)]
    assert evaluate(lambda day: utc_day(utc_midnight(day)), dates) == dict(
        zip(dates, dates)
    )


def test_parse_number_accepts_decimal_comma_or_point(evaluate):
    expected = {"13,4": 13.4, "13.4": 13.4, "-1,2": -1.2, "007": 7.0, "\xa012\n": 12.0}
    expected |= dict.fromkeys(
        [None, "", "NaN", "2e3", "1.234,5", "1,", "<3", "1 2", "1234567890", "٤٢"]
    )
    assert evaluate(parse_number, expected) == expected


def test_parse_limit_requires_strict_comparison_operator(evaluate):
    expected = {
        "<0,3": 0.3,
        "> 6000": 6000.0,
        "<=3": None,
        "3": None,
        "<": None,
        None: None,
    }
    assert evaluate(parse_limit, expected) == expected


def test_parse_range_supports_one_sided_ranges(evaluate):
    expected = {
        "3,6 a 5.0": [3.6, 5.0],
        "5 a -1": [5.0, -1.0],
        "< 47": [None, 47.0],
        "> 38": [38.0, None],
    }
    expected |= dict.fromkeys(
        [None, "", "<47", "1 a", "> 1 a 2", "1 a 2\n", "Ver laudo"], [None, None]
    )
    assert evaluate(lambda text: array(*parse_range(text)), expected) == expected


def test_age_is_null_for_non_numeric_birth_year(evaluate):
    expected = {"1980": 44.0, " 1971 ": 53.0, "1971.0": 53.0, "2042": -18.0}
    expected |= dict.fromkeys([None, "", "AAAA", "n/d", "19 71"])
    assert evaluate(lambda text: age_in(2024, text), expected) == expected


def test_exact_mean_is_independent_of_partitioning(spark):
    df = df_from_columns(spark, value=[0.1, 0.2, 0.3, 1e6 + 0.7] * 25)
    means = {
        df.repartition(num_partitions).agg(exact_mean(col("value"))).first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert means == {250000.325}


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    keys_df = df_from_rows(spark, product([None, "", "x", "xx"], repeat=2), "a b")
    assert keys_df.select(*fingerprint("a", "b").values()).distinct().count() == 16


def test_table_name_parsing_matches_between_python_and_spark(evaluate):
    expected = {
        "A_Exames.csv": "exames",
        "A_EXAMES_2.csv": "exames",
        "_x_lote final.v2.csv": "x",
    }
    expected |= dict.fromkeys(
        ["Exames.csv", "A__1.csv", "A_.csv", "A_b.CSV", "A_b.csv.tmp", "old/A_b.csv"]
    )
    assert evaluate(lines.table_of, expected) == expected
    assert {name: dialect.parse_table_name(name) for name in expected} == expected


def test_split_fields_ignores_delimiters_inside_quotes(evaluate):
    expected = {
        "a|| b |": ["a", "", " b ", ""],
        '"a|b"|""|"say \\"x|y\\""': ["a|b", "", 'say "x|y"'],
        '"' + "a|" * 20000 + '"': ["a|" * 20000],
    }
    assert (
        evaluate(
            lambda line: transform(lines.split_fields(line), lines.unquote), expected
        )
        == expected
    )


def test_consume_header_returns_unique_lowercase_column_names():
    assert dialect.consume_header(["\ufeff", "  ", 'ID|"Na|me"||id\r\n', "1"]) == (
        "id",
        "na|me",
        "_c2",
        "id_c3",
    )
    assert dialect.consume_header(["", " "]) == ()

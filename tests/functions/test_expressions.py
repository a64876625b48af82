from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.sql.functions import col, crc32

from evenkeel.functions import numbers, strings, times
from evenkeel.functions.columns import nested_literal, evaluate_once
from evenkeel.functions.thresholds import label_by_threshold
from evenkeel.sources.records import from_records
from tests.compare import collect_rows
from tests.inspection import physical_plan


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], scope="module")
def check(spark, request):
    """Return a helper asserting that an expression on ``x`` maps each case's key to its value."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def assert_expression(expression, data_type, cases):
        input_df = from_records(session, zip(cases), f"x {data_type}")
        assert collect_rows(input_df.select(expression)) == list(zip(cases.values()))

    return assert_expression


def test_parse_long_accepts_only_plain_integers_in_range(check):
    valid = {"7": 7, "+7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1, "0" * 40 + "1": 1}
    invalid = ["", " 7", "7\n", "7.0", "7L", "1e3", "\u0667", str(2**63), None]
    check(numbers.parse_long("x"), "string", valid | dict.fromkeys(invalid))


def test_parse_double_accepts_only_decimal_notation(check):
    valid = {"9": 9.0, "9.50": 9.5, "-2.5E-4": -0.00025, "+1e+2": 100.0, "1e999": inf}
    invalid = [
        "",
        ".5",
        "5.",
        "9,5",
        "9.5d",
        "NaN",
        "Infinity",
        "0x1p3",
        "9.5\n",
        "\t9",
        None,
    ]
    check(numbers.parse_double("x"), "string", valid | dict.fromkeys(invalid))


def test_finite_or_null(check):
    cases = {0.0: 0.0, -1e308: -1e308, nan: None, inf: None, -inf: None, None: None}
    check(numbers.finite_or_null("x"), "double", cases)


@pytest.mark.parametrize(("inclusive", "at_threshold"), [(True, "yes"), (False, "no")])
def test_label_by_threshold(check, inclusive, at_threshold):
    label = label_by_threshold("x", 9.0, "yes", "no", inclusive=inclusive)
    check(label, "double", {9.1: "yes", 9.0: at_threshold, 8.9: "no", None: None})


def test_split_words_splits_on_ascii_spaces_only(check):
    cases = {"  a  b ": ["a", "b"], "a\tb\xa0c": ["a\tb\xa0c"], "": [], " ": []}
    check(strings.split_words("x"), "string", cases)


def test_word_lengths_and_counts(check):
    words = strings.split_words("x")
    check(strings.longest_length(words), "string", {"": 0, "ab 😀😀😀": 3, "é.": 3})
    check(strings.count_equal(words, "a"), "string", {"": 0, "a A a. a": 2})
    check(strings.utf16_length("x"), "string", {"": 0, "ab": 2, "é😀": 3})


def test_case_conversion(check):
    check(
        strings.ascii_lower("x"), "string", {"ABC": "abc", "ÉTÉ İ": "ÉtÉ İ", None: None}
    )
    check(
        strings.ascii_capitalize("x"),
        "string",
        {"ab cD": "Ab cD", "émile": "émile", "": ""},
    )
    check(
        strings.capitalize("x"), "string", {"ab cD": "Ab cD", "émile": "Émile", "": ""}
    )


def test_time_functions_ignore_session_time_zone_dst(check):
    dst_gap_time = datetime(2026, 3, 8, 2, 30)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    micros = times.epoch_micros("x")
    check(
        micros, "timestamp_ntz", {dst_gap_time: 1_772_937_000_000_000, before_epoch: -1}
    )
    check(
        times.period_index(micros, times.MICROS_PER_HOUR),
        "timestamp_ntz",
        {before_epoch: -1},
    )
    check(
        times.hour_start("x"),
        "timestamp_ntz",
        {dst_gap_time: datetime(2026, 3, 8, 2), None: None},
    )
    week_starts = {
        dst_gap_time: date(2026, 3, 2),
        datetime(2026, 3, 9): date(2026, 3, 9),
    }
    check(times.week_start("x"), "timestamp_ntz", week_starts)


def test_nested_literal_preserves_precision(check):
    check(
        nested_literal([0.1 + 0.2, 1e-300], "array<double>"),
        "int",
        {0: [0.1 + 0.2, 1e-300]},
    )
    check(nested_literal([2**63 - 1], "array<bigint>"), "int", {0: [2**63 - 1]})


def test_evaluate_once_prevents_inlining_into_filter(spark):
    df = evaluate_once(spark.range(9), digest=crc32(col("id").cast("string")))
    assert physical_plan(df.filter("digest > 1 AND digest % 2 = 0")).count("crc32") == 1

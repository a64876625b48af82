"""Readers and writers of line formats. All broken lines here are made up for the tests."""

import itertools
from math import nan

import pytest

from evenkeel.sources.csv_files import read_csv, write_csv
from evenkeel.sources.delimited import parse_delimited, read_delimited, write_delimited
from evenkeel.sources.lines import (
    MalformedLineError,
    accepted,
    count_malformed_lines,
    read_lines,
)
from evenkeel.sources.records import from_records, number_range
from evenkeel.sources.tagged import parse_tagged_untrimmed, read_tagged
from tests.compare import assert_same_rows, collect_rows
from tests.tables import read_part_lines, write_text

SCORE_FIELDS = {"id": "bigint", "score": "double"}


def test_number_range_is_inclusive(spark):
    assert number_range(spark, 1, 1000, "n").count() == 1000
    assert number_range(spark, 1, 0, "n").isEmpty()


def test_read_lines_preserves_content(spark, tmp_path):
    lines = ["", " padded ", "😀\tx", ""]
    assert collect_rows(
        read_lines(spark, write_text(tmp_path / "in.txt", lines))
    ) == list(zip(lines))


def test_read_delimited_casts_fields_and_reports_first_invalid_field(spark, tmp_path):
    cases = {
        "7 9.5 extra fields": (7, 9.5, None),
        "7": (7, None, "bad_score"),
        "7  9.5": (7, None, "bad_score"),
        "7 1e999": (7, None, "bad_score"),
        "x 9.5": (None, 9.5, "bad_id"),
        "": (None, None, "bad_id"),
    }
    parsed_df = read_delimited(
        spark, write_text(tmp_path / "in.txt", cases), SCORE_FIELDS
    )
    assert collect_rows(parsed_df) == [
        (line, *record) for line, record in cases.items()
    ]
    assert count_malformed_lines(parsed_df) == 5
    with pytest.raises(MalformedLineError, match="bad_score: '7'"):
        count_malformed_lines(parsed_df, strict=True)


def test_parse_delimited_rejects_unsupported_field_type(spark):
    with pytest.raises(ValueError, match="date"):
        parse_delimited(from_records(spark, [], "line string"), {"day": "date"})


@pytest.mark.parametrize("delimiter", [" ", "|", "\t"])
def test_delimited_round_trip_overwrites_output(spark, tmp_path, delimiter):
    schema = "id bigint, score double, name string"
    fields = {**SCORE_FIELDS, "name": "string"}
    rows = [
        (2**63 - 1, 0.1 + 0.2, "😀"),
        (-1, 1e-7, "a"),
        (0, 1.7976931348623157e308, "b,c"),
    ]
    write_delimited(
        from_records(spark, [(5, 5.0, "old")], schema), str(tmp_path), delimiter
    )
    write_delimited(from_records(spark, rows, schema), str(tmp_path), delimiter)
    actual_df = accepted(read_delimited(spark, str(tmp_path), fields, delimiter))
    assert sorted(collect_rows(actual_df)) == sorted(rows)


@pytest.mark.parametrize(
    "row", [(None, 1.0), ("", 1.0), ("a b", 1.0), ("a\n", 1.0), ("a", nan)]
)
def test_write_delimited_rejects_values_that_cannot_round_trip(spark, tmp_path, row):
    with pytest.raises(Exception, match="cannot be written as a delimited field"):
        write_delimited(
            from_records(spark, [row], "name string, value double"), str(tmp_path)
        )


def test_read_tagged_splits_on_first_delimiter(spark, tmp_path):
    cases = {
        " é7 // a // b ": ("é7", "a // b", None),
        "7///": ("7", "/", None),
        " // body": ("", "body", "no_sender"),
        " no mark": ("", "no mark", "no_tag"),
    }
    parsed_df = read_tagged(spark, write_text(tmp_path / "in.txt", cases))
    assert collect_rows(parsed_df.drop("line")) == list(cases.values())


def test_parse_tagged_untrimmed_keeps_spaces_and_truncates_at_second_delimiter(spark):
    lines = ["7 // a // b", "//x", "7////x", "7//", "7////", "plain"]
    parsed_df = parse_tagged_untrimmed(from_records(spark, zip(lines), "line string"))
    assert collect_rows(accepted(parsed_df)) == [("7 ", " a "), ("", "x"), ("7", "")]


def test_csv_round_trip_preserves_text(spark, tmp_path):
    fragments = [
        "",
        '"',
        ",",
        "\n",
        "\r",
        " ",
        "\\",
        "#",
        "\t",
        "\0",
        "\ufeff",
        "😀",
        "name",
    ]
    texts = {
        "".join(combination) for combination in itertools.product(fragments, repeat=3)
    }
    rows = [(text, i / 7) for i, text in enumerate(sorted(texts))] + [
        (None, None),
        ("", None),
    ]
    schema = "name string, value double"
    write_csv(from_records(spark, rows, schema).repartition(3), str(tmp_path))

    assert_same_rows(read_csv(spark, str(tmp_path), schema), rows)
    assert all(
        f.read_bytes().startswith(b"name,value\n") for f in tmp_path.glob("part-*")
    )


def test_write_csv_overwrites_output(spark, tmp_path):
    for value in ("old", "new"):
        write_csv(from_records(spark, [(value, 1)], "a string, b int"), str(tmp_path))
    assert read_part_lines(tmp_path) == ["a,b", "new,1"]


@pytest.mark.parametrize(
    "target", ["", "notes.txt"], ids=["its folder", "the file itself"]
)
def test_write_csv_rejects_overwriting_unrelated_files(spark, tmp_path, target):
    write_text(tmp_path / "notes.txt", ["keep me"])
    with pytest.raises(ValueError, match="notes.txt is not output"):
        write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me\n"

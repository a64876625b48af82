"""Strict JSON Lines. All broken lines here are made up for the tests."""

import pytest

from evenkeel.sources.json_lines import (
    write_inferred_table,
    json_field_types,
    parse_json_objects,
    write_json,
)
from evenkeel.sources.records import from_records
from tests.compare import assert_same_rows, collect_rows
from tests.tables import read_part_lines

INVALID_OBJECT_LINES = [
    "",
    "null",
    '"text"',
    '[{"a": 1}]',
    '{"a": 1',
    '{"a": 1} x',
    '{"a": 1}{"a": 1}',
    '{"a": 1}, {"a": 1}',
    '{"a": 1}, {"_seal": "0"}]',
    '{"a": 1,}',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"other": "\\q"}',
    '{"other": "raw\ttab"}',
    '{"other": [1, }',
]


def create_lines_df(spark, lines):
    return from_records(spark, zip(lines), "line string")


def test_valid_line_requires_exactly_one_json_object(spark):
    lines_df = create_lines_df(spark, [*INVALID_OBJECT_LINES, " {} ", '{"_seal": 5}'])
    parsed_df = parse_json_objects(lines_df, {"a": "number"})
    assert collect_rows(parsed_df.filter("problem IS NULL").select("line")) == [
        (" {} ",),
        ('{"_seal": 5}',),
    ]
    assert parsed_df.filter("problem IS NOT NULL AND record IS NOT NULL").isEmpty()
    assert json_field_types(create_lines_df(spark, INVALID_OBJECT_LINES)).isEmpty()


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        ("text", ["é", "7.5", "7.5", "7", "true", "[1]", None]),
        ("string", ["é", "7.5", None, None, None, None, None]),
        ("number", [None, None, 7.5, 7.0, None, None, None]),
    ],
)
def test_parses_values_by_field_kind(spark, kind, expected):
    values = ['"\\u00e9"', '"7.5"', "7.5", "7", "true", "[1]", "null"]
    lines = [
        f'{{"a": 0, "A": 1, "inner": {{"a": 2}}, "\\u0061": {value}}}'
        for value in values
    ]
    parsed_df = parse_json_objects(create_lines_df(spark, lines), {"a": kind})
    assert collect_rows(parsed_df.select("record.a", "problem")) == [
        (value, None) for value in expected
    ]


def test_field_types_use_literal_syntax_and_last_duplicate_key(spark):
    line = (
        '{"a": 1, "b": 1.0, "c": 1e2, "d": "1", "e": "true", "f": false, "g": {"x": "s"}, "h": [],'
        ' "": -0, "q\\"": "\\\\", "big": 123456789012345678901234567890123456789012, "a": null}'
    )
    expected = {
        "a": "null",
        "b": "float",
        "c": "float",
        "d": "string",
        "e": "string",
        "f": "boolean",
        "g": "object",
        "h": "array",
        "": "integer",
        'q"': "string",
        "big": "integer",
    }
    field_types_df = json_field_types(create_lines_df(spark, [line])).filter(
        "field_name IS NOT NULL"
    )
    assert_same_rows(field_types_df, expected.items())


def test_parses_long_escaped_string_without_truncation(spark):
    lines_df = create_lines_df(spark, ['{"a": "' + '\\"x' * 200_000 + '"}'])
    assert (
        json_field_types(lines_df).filter("field_name = 'a'").first().json_type
        == "string"
    )
    assert (
        parse_json_objects(lines_df, {"a": "text"}).first().record.a == '"x' * 200_000
    )


def test_schema_inference_uses_all_valid_lines_and_skips_invalid_lines(spark, tmp_path):
    lines = ['{"n": 1}'] * 500 + [
        '{"n": 1.5, "rare": {"x": [1]}}',
        '{"cut": 1',
        '[{"listed": 1}]',
    ]
    inferred_df = write_inferred_table(create_lines_df(spark, lines), str(tmp_path))
    assert (
        inferred_df.schema.simpleString()
        == "struct<n:double,rare:struct<x:array<bigint>>>"
    )
    assert inferred_df.count() == 501


def test_schema_inference_resolves_field_name_collisions(spark, tmp_path):
    line = '{"A": 1, "a": 2, "x.y z": 3, "in": [{"K": 4, "k": 5}]}'
    (row,) = (
        write_inferred_table(create_lines_df(spark, [line]), str(tmp_path))
        .toArrow()
        .to_pylist()
    )
    assert row == {"A": 1, "a_2": 2, "x.y z": 3, "in": [{"K": 4, "k_2": 5}]}


def test_schema_inference_with_no_fields(spark, tmp_path):
    inferred_df = write_inferred_table(
        create_lines_df(spark, ["{}", "broken"]), str(tmp_path)
    )
    assert (inferred_df.columns, inferred_df.count()) == ([], 1)


def test_write_json_includes_null_fields_and_overwrites_output(spark, tmp_path):
    for value in ("old", None):
        written_df = write_json(
            from_records(spark, [(value, 1)], "a string, b int"), str(tmp_path)
        )
    assert read_part_lines(tmp_path) == ['{"a":null,"b":1}']
    assert collect_rows(written_df) == [(None, 1)]

"""Strict JSON Lines support that requires exactly one valid object per line.

Spark's built-in reader is lenient: it accepts single quotes, expands a top-level array into
multiple rows and ignores text after the first value. These parsers flag such lines as malformed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    lit,
    regexp_replace,
    struct,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from evenkeel.functions.columns import evaluate_once
from evenkeel.sources.lines import write_lines
from evenkeel.sources.output import safe_overwrite_writer
from evenkeel.workspace import new_scratch_path

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'

# Each line is parsed with a sentinel, as the array [line, {"_seal": hash of the line}]. The
# sentinel is the second and final element only if the line is exactly one JSON value.
_IS_SINGLE_OBJECT = """
    size(_parsed) = 2 AND get(_parsed, 0) IS NOT NULL
    AND get(_parsed, 1)['_seal'] = string(xxhash64(line))
"""

# The parser round-trips numbers through a double, turning 1.50 into 1.5. If a value may have been
# reformatted, the line is reparsed with each number quoted and wrapped in start and end markers.
_MAYBE_REFORMATTED_PATTERN = r'\A(0\z|-?[0-9]+\.[0-9]+(E-?[0-9]+)?\z|"-?Infinity|[\[{])'
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9.eE+-]++)'
_START_MARKER = "concat('<', xxhash64(line), '<')"
_END_MARKER = "concat('>', xxhash64(line), '>')"

# Maps each field kind to its parse type and the SQL template that extracts its value.
_FIELD_KINDS = {
    "text": ("string", "{0}"),
    "string": (
        "variant",
        "if(schema_of_variant({0}) = 'STRING', try_cast({0} AS string), NULL)",
    ),
    "number": (
        "variant",
        "if(schema_of_variant({0}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({0} AS double))",
    ),
}


def parse_json_objects(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse the declared top-level fields of each ``line`` into a ``record`` struct column.

    ``fields`` maps names to kinds. A ``string`` or ``number`` field is null unless the value has
    that JSON type; a ``text`` field accepts any value and returns non-strings as JSON text. If the
    line is not exactly one object, ``record`` is null and ``problem`` is set.
    """
    field_ddls, value_exprs = ["_seal: string"], []
    for name, kind in fields.items():
        if kind not in _FIELD_KINDS:
            raise ValueError(f"unsupported kind of field: {kind}")
        parsed_type, value_sql = _FIELD_KINDS[kind]
        field_ddls.append(f"`{name}`: {parsed_type}")
        value_sql = value_sql.format(f"get(_parsed, 0).`{name}`")
        value_exprs.append(
            f"{_original_text_sql(value_sql, name) if kind == 'text' else value_sql} AS `{name}`"
        )
    parsed = _parse_with_sentinel(
        lines, col("line"), f"struct<{', '.join(field_ddls)}>"
    )
    return parsed.selectExpr(
        "* EXCEPT (_parsed)",
        f"if({_IS_SINGLE_OBJECT}, struct({', '.join(value_exprs)}), NULL) AS record",
        f"if({_IS_SINGLE_OBJECT}, NULL, 'not_a_json_object') AS problem",
    )


def json_field_types(lines: DataFrame) -> DataFrame:
    """Return a ``(field_name, json_type)`` row for each top-level field of each valid line.

    Numbers are classified as ``integer`` or ``float`` by their literal form. For duplicate keys,
    the last value is used. Each valid line also emits one row with a null name for counting lines.
    """
    # Values are parsed as text, so prefix every string with "s" to distinguish "1" from 1.
    prefixed_line = regexp_replace("line", _STRING_TOKEN, '"s$1"')
    objects = _parse_with_sentinel(lines, prefixed_line, "map<string, string>").filter(
        _IS_SINGLE_OBJECT
    )
    field_arrays = objects.selectExpr(
        "reverse(map_keys(get(_parsed, 0))) AS names",
        "reverse(map_values(get(_parsed, 0))) AS texts",
        "size(array_distinct(names)) = size(names) AS all_differ",
    )
    fields = field_arrays.selectExpr(
        "*", "posexplode(array_append(names, NULL)) AS (i, name)"
    )
    deduplicated = fields.filter(
        "all_differ OR name IS NULL OR array_position(names, name) = i + 1"
    )
    return deduplicated.selectExpr("name", "get(texts, i) AS text").selectExpr(
        "substring(name, 2) AS field_name",
        """CASE WHEN text IS NULL THEN 'null'
                WHEN startswith(text, 's') THEN 'string'
                WHEN startswith(text, '[') THEN 'array'
                WHEN startswith(text, '{') THEN 'object'
                WHEN text IN ('true', 'false') THEN 'boolean'
                WHEN text RLIKE '^-?[0-9]+$' THEN 'integer'
                ELSE 'float' END AS json_type""",
    )


def _original_text_sql(value_sql: str, field_name: str) -> str:
    """Build SQL that restores the original number formatting in a parsed field's text."""
    replacement = f"""concat('$1"', {_START_MARKER}, '$2', {_END_MARKER}, '"')"""
    marked_line = f"regexp_replace(line, r'{_NEXT_NUMBER_PATTERN}', {replacement})"
    marked_value = (
        f"from_json({marked_line}, 'struct<`{field_name}`: string>').`{field_name}`"
    )
    marker_pattern = f"""concat('"?', {_START_MARKER}, '|', {_END_MARKER}, '"?')"""
    return f"if({value_sql} RLIKE r'{_MAYBE_REFORMATTED_PATTERN}', regexp_replace({marked_value}, {marker_pattern}, ''), {value_sql})"


def _parse_with_sentinel(
    lines: DataFrame, json_text: Column, element_type: str
) -> DataFrame:
    sentinel_suffix = expr("""concat(',{"_seal":"', string(xxhash64(line)), '"}]')""")
    json_array = concat(lit("["), json_text, sentinel_suffix)
    return evaluate_once(
        lines,
        _parsed=from_json(json_array, f"array<{element_type}>", _STRICT_JSON_OPTIONS),
    )


def infer_schema(spark: SparkSession, path: str) -> StructType:
    """Infer a schema from every line of the JSON Lines files at ``path``."""
    return _read_inferred(spark, path).schema


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the JSON Lines files at ``path`` and return a DataFrame that reads them.

    Row order is preserved, and null fields are written explicitly.
    """
    safe_overwrite_writer(df, path).json(path, ignoreNullFields=False)
    return df.sparkSession.read.json(path, df.schema)


def write_inferred_table(lines: DataFrame, path: str) -> DataFrame:
    """Write all fields of the valid ``lines`` to a Parquet table at ``path`` and return it.

    The schema is inferred from every line, and mixed-type fields become strings. A name that
    differs from an earlier one only in case gets a numeric suffix to avoid ambiguous references.
    """
    spark = lines.sparkSession
    staging_path = new_scratch_path(spark, "json-objects")
    write_lines(parse_json_objects(lines, {}).filter("problem IS NULL"), staging_path)

    inferred = _read_inferred(spark, staging_path)
    schema = _disambiguate_field_names(inferred.schema)
    if not schema.fields:
        return spark.read.text(staging_path).select()
    renamed = inferred.select(struct("*").cast(schema).alias("record")).select(
        "record.*"
    )
    safe_overwrite_writer(renamed, path).parquet(path)
    return spark.read.schema(schema).parquet(path)


def _read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON in a separate case-sensitive session so names differing in case do not collide."""
    case_sensitive_session = spark.newSession()
    case_sensitive_session.conf.set("spark.sql.caseSensitive", "true")
    return case_sensitive_session.read.options(**_STRICT_JSON_OPTIONS).json(path)


def _disambiguate_field_names(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_disambiguate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    seen_names, fields = set(), []
    for field in data_type:
        name, suffix = field.name, 1
        while name.lower() in seen_names:
            suffix += 1
            name = f"{field.name}_{suffix}"
        seen_names.add(name.lower())
        fields.append(StructField(name, _disambiguate_field_names(field.dataType)))
    return StructType(fields)

"""Strict, lossless parsing and serialization of rows as JSON objects.

Parsing has two steps. The object is first parsed into a string map of its top-level values, which
distinguishes a missing key from an explicit null. Each value, quoted or not, is then cast to its
column's type; a value that cannot be cast becomes null instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.times import bind_as_of, iso_timestamp_sql
from tillhouse.model import ID, INT, MONEY, TEXT, TIME, Field

# The map column that holds a parsed object; null if the input is not a JSON object.
JSON_FIELDS = "json_fields"

# The pattern that a raw value must match, by type. Spark's casts alone are far more permissive.
_TYPE_PATTERNS = {
    ID: r"-?[0-9]++",
    INT: r"-?[0-9]++",
    MONEY: r"-?[0-9]++(?:\.[0-9]++)?",
    TIME: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?",
}

# Group 1 runs from the previous match up to the next number, skipping string literals; group 2 is the number.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}\]])"
)

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_json_objects(
    df: DataFrame, json_expr: str, into: str = JSON_FIELDS
) -> DataFrame:
    """Parse the SQL expression ``json_expr`` and add its top-level values as the string map column ``into``.

    The map is null unless the input is exactly one standard JSON object.
    """
    # Quote numbers first: Spark converts unquoted numbers to strings via double, which loses precision.
    quoted_json = (
        f"""regexp_replace({json_expr}, r'{_NEXT_NUMBER_PATTERN}', '$1"$2"')"""
    )
    # Spark also ignores trailing content after the first value. Wrap the input in an array with its own
    # checksum: finding that checksum as the second element proves there is no trailing content.
    checksum = f"CAST(xxhash64({json_expr}) AS string)"
    json_array = (
        f"""concat('[', {quoted_json}, ',{{"checksum":"', {checksum}, '"}}]')"""
    )
    parsed = (
        f"from_json({json_array}, 'array<map<string,string>>', {_STRICT_JSON_OPTIONS})"
    )
    is_single_object = f"size(json_list) = 2 AND CAST(get(json_list, 1)['checksum'] AS string) = {checksum}"
    # Exploding a single-element array stops the optimizer from inlining the parse into each downstream filter.
    return (
        df.selectExpr("*", f"explode(array({parsed})) AS json_list")
        .selectExpr("*", f"IF({is_single_object}, get(json_list, 0), NULL) AS {into}")
        .drop("json_list")
    )


def explode_json_types(df: DataFrame, json_expr: str) -> DataFrame:
    """Explode the JSON object in ``json_expr`` into one row per top-level ``field_name``, with its ``json_type``."""
    # Prefix every string with "s" so that the first character of any value identifies its JSON type.
    prefixed_json = (
        rf"""regexp_replace({json_expr}, r'"((?:[^"\\]++|\\.)*+)"', '"s$1"')"""
    )
    json_type = """
        CASE coalesce(left(member.value, 1), 'n')
            WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 's' THEN 'string'
            WHEN '[' THEN 'array' WHEN '{' THEN 'object' ELSE 'number' END"""
    member_lambda = f"member -> struct(substring(member.key, 2) AS field_name, {json_type} AS json_type)"
    parsed_df = parse_json_objects(
        df.selectExpr("*", f"{prefixed_json} AS marked_json"), "marked_json"
    )
    return parsed_df.selectExpr(
        *df.columns,
        f"inline(array_distinct(transform(map_entries({JSON_FIELDS}), {member_lambda})))",
    )


def cast_json_value_sql(raw_value: str, sql_type: str) -> str:
    """Return SQL that casts a raw JSON value to ``sql_type``, yielding null on a type mismatch."""
    if sql_type == TEXT:
        return raw_value
    return rf"try_cast(regexp_extract({raw_value}, r'\A{_TYPE_PATTERNS[sql_type]}\z', 0) AS {sql_type})"


def is_key_missing_sql(field: Field, source: str = JSON_FIELDS) -> str:
    """Return SQL that is true if a parsed object lacks the field's key. An explicit null counts as present."""
    return f"NOT map_contains_key({source}, '{field.name}')"


def typed_columns_sql(
    fields: Iterable[Field],
    defaults_as_of: datetime | None = None,
    source: str = JSON_FIELDS,
) -> list[str]:
    """Return select expressions for a parsed object's fields, each null if missing, null or of the wrong type.

    If ``defaults_as_of`` is set, missing keys get the model's defaults as of that time. Explicit nulls
    and values of the wrong type do not.
    """
    select_exprs = []
    for field in fields:
        value = cast_json_value_sql(f"{source}['{field.name}']", field.type)
        if defaults_as_of and field.default:
            value = f"IF({is_key_missing_sql(field, source)}, {bind_as_of(field.default, defaults_as_of)}, {value})"
        select_exprs.append(f"{value} AS {field.name}")
    return select_exprs


def parse_json_rows(
    df: DataFrame,
    json_expr: str,
    fields: Iterable[Field],
    defaults_as_of: datetime | None = None,
) -> DataFrame:
    """Parse the JSON objects in ``json_expr``, adding ``json_fields`` and one typed column per field."""
    return parse_json_objects(df, json_expr).selectExpr(
        "*", *typed_columns_sql(fields, defaults_as_of)
    )


def encode_json_sql(fields: Iterable[Field], prefix: str = "") -> str:
    """Return SQL that serializes the fields as a JSON object that round-trips, preserving nulls and microseconds."""
    members = []
    for field in fields:
        value = f"{prefix}{field.name}"
        members.append(
            f"'{field.name}', {iso_timestamp_sql(value) if field.type == TIME else value}"
        )
    return (
        f"to_json(named_struct({', '.join(members)}), map('ignoreNullFields', 'false'))"
    )

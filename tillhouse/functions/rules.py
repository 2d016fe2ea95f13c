"""Row validation SQL that lists the failing columns, comma-separated and in schema order."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime

from tillhouse.functions.json_rows import JSON_FIELDS
from tillhouse.functions.times import bind_as_of
from tillhouse.model import TEXT, Field


def matching_field_names_sql(
    fields: Iterable[Field], condition: Callable[[Field], str]
) -> str:
    """Return SQL listing the fields whose condition is true, yielding an empty string if there are none."""
    name_exprs = (f"IF({condition(field)}, '{field.name}', NULL)" for field in fields)
    return f"concat_ws(',', {', '.join(name_exprs)})"


def invalid_columns_sql(
    fields: Iterable[Field],
    strict_as_of: datetime | None = None,
    from_json: bool = True,
) -> str:
    """Return SQL listing the columns that violate a storage rule or, if ``strict_as_of`` is set, a loader rule.

    If ``from_json`` is true, a type mismatch also counts as a violation.
    """

    def is_invalid_sql(field: Field) -> str:
        violations = []
        if field.required:
            violations.append(f"{field.name} IS NULL")
        elif from_json and field.type != TEXT:
            violations.append(
                f"({field.name} IS NULL AND {JSON_FIELDS}['{field.name}'] IS NOT NULL)"
            )
        if field.check:
            violations.append(f"NOT ({field.check})")
        if field.strict and strict_as_of:
            violations.append(f"NOT ({bind_as_of(field.strict, strict_as_of)})")
        return " OR ".join(violations) or "false"

    return matching_field_names_sql(fields, is_invalid_sql)


def differing_columns_sql(fields: Iterable[Field], left: str, right: str) -> str:
    """Return SQL listing the columns that differ between two structs, using null-safe comparison."""
    return matching_field_names_sql(
        fields,
        lambda field: f"{left}.{field.name} IS DISTINCT FROM {right}.{field.name}",
    )

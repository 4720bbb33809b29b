"""String matching, value mapping and CSV parsing helpers."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    map_from_arrays,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    to_json,
    try_element_at,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
INTEGER_PATTERN = "-?[0-9]+"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_VALID_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'
_DELIMITED_FIELD_PATTERN = rf',(?:"({_QUOTED_CONTENT_PATTERN})"(?=,|\z)|([^,]*+))'


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Unlike `$`, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def lookup_value(
    key: Column, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up `key` in a config mapping. Uses a map literal, as the mapping is too small to justify a join."""
    if not mapping:
        return lit(default)
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return coalesce(try_element_at(lookup_map, key), lit(default))


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain dots or spaces, such as one from a file header."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Return an escaped Spark SQL string literal that is also safe inside a template with `{placeholders}`."""
    return (
        "'"
        + re.sub(r"['\\{}]", lambda match: f"\\u{ord(match.group()):04x}", text)
        + "'"
    )


def csv_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of unquoted fields."""
    # A line never contains a newline, so it is safe to use as a temporary field delimiter.
    delimited = regexp_replace(
        concat(lit(","), line), _DELIMITED_FIELD_PATTERN, "\n$1$2"
    )
    unquoted = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    return when(line.contains('"'), split(unquoted, "\n")).otherwise(split(line, ","))


def has_broken_quotes(line: Column) -> Column:
    """Check for quotes that are unclosed, or that neither enclose a field nor are doubled inside a quoted field."""
    return line.contains('"') & ~matches(
        line, f"{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN})*+"
    )


def cast_field(text: Column, data_type: str) -> Column:
    """Cast a field to its declared type. Numbers become null unless they use plain notation and fit the type."""
    if data_type == "string":
        return text
    fraction_pattern = (
        rf"(\.[0-9]{{1,{decimal_scale(data_type)}}})?"
        if decimal_scale(data_type)
        else ""
    )
    return when(
        matches(text, INTEGER_PATTERN + fraction_pattern), text.try_cast(data_type)
    )


def decimal_scale(data_type: str) -> int:
    """Return the scale of a type such as `decimal(18,2)`, or 0 for non-decimal types."""
    return (
        int(data_type.removesuffix(")").partition(",")[2])
        if data_type.startswith("decimal")
        else 0
    )


def unparsed_fields_to_json(failure_conditions: Mapping[str, Column]) -> Column:
    """Return a JSON object of the raw string columns whose failure condition is true, or null if there are none."""
    raw_values = [
        when(condition, col(name)).alias(name)
        for name, condition in failure_conditions.items()
    ]
    return when(coalesce(*raw_values).isNotNull(), to_json(struct(*raw_values)))

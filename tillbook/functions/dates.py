"""Strict date and time parsing, and derived calendar keys."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime
from itertools import takewhile

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_format,
    dayofmonth,
    lit,
    lpad,
    month,
    substring,
    substring_index,
    try_to_date,
    weekday,
    when,
    year,
)

from tillbook.functions.text import matches, sql_string
from tillbook.rules import OTHER, Daypart, Rules

# Regexes for date format tokens that do not simply match one digit per letter.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMM": "[A-Za-z]{3}",
    "MMMM": "[A-Za-z]+",
}
_TIME_PATTERN = "([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _date_format_to_regex(pattern: str) -> str:
    """Convert a Spark date pattern to a regex that matches strings in that format."""

    def token_to_regex(match: re.Match[str]) -> str:
        token = match.group()
        if not token[0].isalpha():
            return re.escape(token.strip("'"))
        return _FIELD_PATTERNS.get(
            token, "[0-9]{1,2}" if len(token) == 1 else f"[0-9]{{{len(token)}}}"
        )

    return re.sub(r"'[^']*'|([A-Za-z])\1*|.", token_to_regex, pattern)


def parse_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse `text` with the first format that matches exactly and yields a valid date, or return null.

    The regex pre-check avoids the parser throwing and catching an exception for every row in a different format.
    """
    return coalesce(
        *[
            when(
                matches(text, _date_format_to_regex(pattern)),
                _parse_with_format(text, pattern),
            )
            for pattern in formats
        ]
    )


def parses_differently(
    text: Column, formats: Sequence[str], other_formats: Sequence[str]
) -> Column:
    """Check whether two format lists parse `text` differently.

    Only values that match a format after the lists' common prefix are parsed.
    """
    prefix_length = len(
        list(takewhile(lambda pair: pair[0] == pair[1], zip(formats, other_formats)))
    )
    candidate_regex = "|".join(
        map(
            _date_format_to_regex,
            [*formats[prefix_length:], *other_formats[prefix_length:]],
        )
    )
    return matches(text, candidate_regex) & ~parse_date(text, formats).eqNullSafe(
        parse_date(text, other_formats)
    )


def _parse_with_format(text: Column, pattern: str) -> Column:
    """Parse a date. Numeric formats are reordered to ISO and cast, which is twice as fast as the general parser."""
    numeric_match = re.fullmatch(
        r"(yyyy|MM?|dd?)([-/.])(yyyy|MM?|dd?)\2(yyyy|MM?|dd?)", pattern
    )
    if not numeric_match:
        return try_to_date(text, pattern)
    first, separator, second, third = numeric_match.groups()
    if (first[0], second[0], separator) != ("y", "M", "-"):
        parts = {
            first[0]: substring_index(text, separator, 1),
            second[0]: substring_index(
                substring_index(text, separator, 2), separator, -1
            ),
            third[0]: substring_index(text, separator, -1),
        }
        text = concat_ws("-", parts["y"], parts["M"], parts["d"])
    return text.try_cast("date")


def standard_time(text: Column) -> Column:
    """Normalize `H:mm:ss` or `HH:mm:ss` to `HH:mm:ss`. Return null for any other input."""
    return when(matches(text, _TIME_PATTERN), lpad(text, 8, "0"))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal that is independent of the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def date_key(date_col: Column, rules: Rules) -> Column:
    """Return the date as a yyyyMMdd integer, or null outside the configured calendar range."""
    key = year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)
    return when(date_col.between(rules.calendar_start, rules.calendar_end), key)


def is_weekend(date_col: Column | str) -> Column:
    return weekday(date_col) >= 5


def month_key(date_col: Column | str) -> Column:
    return date_format(date_col, "yyyy-MM")


def month_start(key: Column | str = "month_key") -> Column:
    """Return the first day of a `yyyy-MM` month."""
    return concat(key, lit("-01")).cast("date")


def month_index(key: Column | str = "month_key") -> Column:
    """Return an index that increases by one per calendar month."""
    return substring(key, 1, 4).cast("int") * 12 + substring(key, 6, 2).cast("int") - 1


def daypart_sql(hour: str, dayparts: Sequence[Daypart]) -> str:
    """Build a SQL CASE expression that maps an hour to its daypart label."""
    branches = [
        f"WHEN {hour} BETWEEN {daypart.first_hour:d} AND {daypart.last_hour:d} THEN {sql_string(daypart.label)}"
        for daypart in dayparts
    ]
    return f"CASE {' '.join(branches)} ELSE {sql_string(OTHER)} END"

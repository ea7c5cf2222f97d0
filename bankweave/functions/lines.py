"""Split text into lines and lines into fields, with or without CSV quoting.

The regexes use possessive quantifiers so they run in linear time and constant stack space on input of any length.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    concat,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from bankweave.functions.columns import ColumnLike, column

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'


def normalize_line_endings(text: ColumnLike) -> Column:
    """Convert CRLF and CR line endings to LF."""
    return replace(replace(column(text), lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def split_lines(text: ColumnLike) -> Column:
    """Split text on CRLF, LF or CR and drop empty lines."""
    return array_remove(split(replace(column(text), lit("\r"), lit("\n")), "\n"), "")


def split_fields(line: ColumnLike, sep: str) -> Column:
    """Split on every separator, treating quotes as literal text and keeping empty fields."""
    return split(column(line), re.escape(sep), -1)


def field_at(line: ColumnLike, sep: str, index: int) -> Column:
    """Return the field at a zero-based index, ignoring CSV quoting; null if the index is out of range."""
    return get(split_fields(line, sep), index)


def join_fields(
    fields: ColumnLike, extra_values: Sequence[ColumnLike], sep: str
) -> Column:
    """Append values to an array of fields and join them into a line. Nulls become empty fields to preserve positions."""
    extra_fields = array(
        *(column(value).cast("string") for value in extra_values)
    ).cast("array<string>")
    return array_join(concat(column(fields), extra_fields), sep, "")


def unquote_line(line: ColumnLike) -> Column:
    """Remove CSV quoting from a comma-separated line, keeping all commas. Unquoted lines are unchanged.

    For a field that starts with a quote, the opening and closing quotes are removed and doubled quotes between them
    are unescaped. An unclosed quote extends to the end of the line.
    """
    line = column(line)
    field_pattern = rf'\A"({_QUOTED_CONTENT})"?+([^,]*+)'

    def unquote_field(field: Column) -> Column:
        unquoted = concat(
            _unescape_quotes(regexp_extract(field, field_pattern, 1)),
            regexp_extract(field, field_pattern, 2),
        )
        return when(field.startswith('"'), unquoted).otherwise(field)

    fields = regexp_extract_all(
        concat(lit(","), line), lit(rf',((?:"{_QUOTED_CONTENT}"?+)?+[^,]*+)'), 1
    )
    return when(
        line.contains('"'), array_join(transform(fields, unquote_field), ",")
    ).otherwise(line)


def is_well_quoted(text: ColumnLike, sep: str) -> Column:
    """Check whether every quote in CSV text either encloses a whole field or is doubled inside a quoted field."""
    text = column(text)
    non_delimiter = rf"[^{re.escape(sep)}\r\n]"
    pattern = (
        rf'\A(?:[^"]++|(?<!{non_delimiter})"{_QUOTED_CONTENT}"(?!{non_delimiter}))*+\z'
    )
    return ~text.contains('"') | text.rlike(pattern)


def split_records(text: ColumnLike) -> Column:
    """Split correctly quoted CSV text into non-empty records, preserving line breaks inside quotes."""
    text = column(text)
    records = regexp_extract_all(text, lit(r'(?:[^"\r\n]++|"[^"]*+")++'), 0)
    return when(text.contains('"'), records).otherwise(split_lines(text))


def split_quoted_fields(record: ColumnLike, sep: str) -> Column:
    """Split a correctly quoted CSV record into fields and unquote them."""
    record = column(record)
    escaped_sep = re.escape(sep)
    pattern = rf'{escaped_sep}"?+((?<="){_QUOTED_CONTENT}|[^{escaped_sep}]*+)'
    fields = regexp_extract_all(concat(lit(sep), record), lit(pattern), 1)
    return when(record.contains('"'), transform(fields, _unescape_quotes)).otherwise(
        split_fields(record, sep)
    )


def split_fields_lenient(line: ColumnLike, sep: str) -> Column:
    """Split a possibly malformed line. Quotes that enclose a whole field are CSV quoting; all others are literal."""
    line = column(line)
    escaped_sep = re.escape(sep)
    quoted_pattern = rf'"({_QUOTED_CONTENT})"'

    def unquote_field(field: Column) -> Column:
        unquoted = _unescape_quotes(substr(field, lit(2), length(field) - 2))
        return when(field.rlike(rf"\A{quoted_pattern}\z"), unquoted).otherwise(field)

    pattern = rf"{escaped_sep}({quoted_pattern}(?={escaped_sep}|\z)|[^{escaped_sep}]*+)"
    fields = regexp_extract_all(concat(lit(sep), line), lit(pattern), 1)
    return when(line.contains('"'), transform(fields, unquote_field)).otherwise(
        split_fields(line, sep)
    )


def _unescape_quotes(text: Column) -> Column:
    return replace(text, lit('""'), lit('"'))

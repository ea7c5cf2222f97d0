"""Trimming, marker removal and name normalization."""

from __future__ import annotations

import string
import unicodedata
from functools import cache
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    lit,
    nullif,
    regexp_replace,
    replace,
    sort_array,
    split,
    translate,
    trim,
    when,
)

from bankweave.functions.columns import ColumnLike, column

TrimMode = Literal["space", "control", "unicode"]

# Code points that each mode strips. "unicode" is the White_Space property and the separators U+001C to U+001F.
TRIMMED_CODE_POINTS = {
    "space": [0x20],
    "control": range(0x21),
    "unicode": [
        *range(0x09, 0x0E),
        *range(0x1C, 0x21),
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    ],
}
_COMBINING_MARKS = r"[\x{300}-\x{36f}]"
# No code point at or above this limit decomposes to a Latin letter or a digit.
_LATIN_SCAN_LIMIT = 0x2200


def trim_text(text: ColumnLike, mode: TrimMode = "space") -> Column:
    """Trim spaces, all code points up to U+0020, or Unicode whitespace from both ends, depending on ``mode``."""
    text = column(text)
    # Trimming by a character set is slow, so skip it when both ends are visible ASCII.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(lit(b"!"), lit(b"~"))
    return when(is_trimmed, text).otherwise(
        btrim(text, lit("".join(map(chr, TRIMMED_CODE_POINTS[mode]))))
    )


def remove_marker(text: ColumnLike, marker: str) -> Column:
    """Remove every case-sensitive occurrence of a literal in one pass, without trimming."""
    return replace(column(text), lit(marker), lit(""))


def strip_marker(text: ColumnLike, marker: str, mode: TrimMode = "control") -> Column:
    """Remove every occurrence of a literal, then trim."""
    return trim_text(remove_marker(text, marker), mode)


def remove_pattern(text: ColumnLike, pattern: str) -> Column:
    """Remove every match of a regular expression, without trimming."""
    return regexp_replace(column(text), pattern, "")


def if_contains(
    text: ColumnLike, substring: str, then: Column, otherwise: Column
) -> Column:
    """Choose between two values by a case-sensitive substring test. Return null if ``text`` is null."""
    has_substring = column(text).contains(substring)
    return when(has_substring, then).when(~has_substring, otherwise)


def empty_to_null(text: ColumnLike) -> Column:
    return nullif(column(text), lit(""))


def normalize_name(name: ColumnLike) -> Column:
    """Strip accents, uppercase a-z, and join the resulting runs of A-Z and 0-9 with single spaces."""
    unaccented = translate(
        remove_pattern(name, _COMBINING_MARKS), *_build_accent_translation()
    )
    return trim(regexp_replace(unaccented, "[^A-Z0-9]+", " "))


def tokenize_name(name: ColumnLike) -> Column:
    """Return the sorted, distinct tokens of the normalized name."""
    return sort_array(
        array_distinct(array_remove(split(normalize_name(name), " "), ""))
    )


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Build the ``translate`` arguments that map Latin letters, accented or not, to their uppercase NFD base letter."""
    base_chars = {
        char: unicodedata.normalize("NFD", char)[0]
        for char in map(chr, range(_LATIN_SCAN_LIMIT))
    }
    translation = {
        char: base.upper()
        for char, base in base_chars.items()
        if base in string.ascii_letters
    }
    return "".join(translation), "".join(translation.values())

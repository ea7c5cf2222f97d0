"""Decode and transcode the character encodings used by source files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    encode,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    substr,
    substring,
    translate,
    when,
)

from bankweave.functions.columns import ColumnLike, column

UTF_8 = "utf-8"
LATIN_1 = "iso-8859-1"
WINDOWS_1252 = "windows-1252"

BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Windows-1252 differs from Latin-1 only in this range. Its five undefined bytes keep their code points.
_C1_CONTROL_BYTES = bytes(range(0x80, 0xA0))
_WINDOWS_1252_C1_CHARS = "".join(
    bytes([byte]).decode(WINDOWS_1252, "ignore") or chr(byte)
    for byte in _C1_CONTROL_BYTES
)


def is_utf8(data: ColumnLike) -> Column:
    return is_valid_utf8(column(data).cast("string"))


def decode_text(data: ColumnLike, encoding: str) -> Column:
    """Decode bytes to a string. Invalid UTF-8 is replaced with U+FFFD instead of failing the job."""
    data = column(data)
    if encoding.lower() == UTF_8:
        return make_valid_utf8(data.cast("string"))
    if encoding.lower() == WINDOWS_1252:
        return latin1_as_windows(decode(data, LATIN_1))
    return decode(data, encoding)


def latin1_as_windows(text: Column) -> Column:
    """Reinterpret Latin-1 decoded text as Windows-1252, for which Spark has no built-in decoder."""
    reinterpreted = translate(
        text, _C1_CONTROL_BYTES.decode(LATIN_1), _WINDOWS_1252_C1_CHARS
    )
    return when(text.rlike(r"[\x80-\x9f]"), reinterpreted).otherwise(text)


def strip_byte_order_mark(data: ColumnLike) -> Column:
    """Remove the leading UTF-8 byte order mark (BOM) from binary data, if present."""
    data, bom_len = column(data), len(BYTE_ORDER_MARK)
    return when(
        substring(data, 1, bom_len) == lit(BYTE_ORDER_MARK),
        substr(data, lit(bom_len + 1)),
    ).otherwise(data)


def transcode(
    data: ColumnLike, source_encoding: str, target_encoding: str = UTF_8
) -> Column:
    """Convert bytes from the source encoding to the target encoding."""
    return encode(decode_text(data, source_encoding), target_encoding)

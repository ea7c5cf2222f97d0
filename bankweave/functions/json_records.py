"""Serialize rows to flat JSON messages and parse them back.

``to_json_record`` and ``from_json_record`` run in the JVM and suit typed messages. Spark's parser is unsuitable for
payloads that must be validated and forwarded verbatim: it ignores text after the object, rewrites ``53962681.0`` as
``5.3962681E7`` and confuses an unquoted ``NaN`` with a string. Use the ``extract_json_*`` functions for strict parsing.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    btrim,
    concat,
    from_json,
    lit,
    nanvl,
    nullif,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
)

from bankweave.functions.columns import ColumnLike, column
from bankweave.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

FIELDS_TYPE = "array<struct<field_name: string, field_value: string>>"

_FIELD_ARROW_TYPE = pa.struct({"field_name": pa.string(), "field_value": pa.string()})
_MEMBER_START = re.compile(r'\s*[{,]\s*("(?:[^"\\]++|\\.)*+")\s*:\s*')
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{}]')
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")
# The decoder keeps numbers as raw bytes, so the only possible float is an unquoted NaN.
_JSON_TYPE_NAMES = {
    str: "string",
    bytes: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
    float: "nan",
}
_TEXT_TYPES = {str, bytes, type(None)}


def to_json_record(*columns: ColumnLike) -> Column:
    """Serialize the columns as a flat JSON object. Nulls are included, and non-ASCII text is not escaped."""
    return to_json(struct(*map(column, columns)), {"ignoreNullFields": "false"})


def from_json_record(text: ColumnLike, schema: StructType) -> list[Column]:
    """Parse JSON into one typed column per schema field. Missing keys, unquoted ``NaN`` and malformed JSON yield null."""
    record = from_json(column(text), schema, {"allowSingleQuotes": "false"})

    def extract_field(name: str) -> Column:
        if isinstance(schema[name].dataType, (DoubleType, FloatType)):
            return nanvl(record[name], lit(None).cast(schema[name].dataType))
        if isinstance(schema[name].dataType, StringType):
            # Spark wraps an unquoted NaN in literal quotes when parsing it into a string field.
            return nullif(record[name], lit('"NaN"'))
        return record[name]

    return [extract_field(name).alias(name) for name in schema.names]


def to_json_string(text: Column) -> Column:
    """Encode text as a JSON string literal, or as JSON ``null`` if it is null."""
    fast_path = when(~text.rlike(r'["\\\x00-\x1f]'), concat(lit('"'), text, lit('"')))
    return fast_path.otherwise(btrim(to_json(array(text)), lit("[]")))


def extract_json_values(payload: ColumnLike, keys: Sequence[str]) -> Column:
    """Return the values of ``keys`` as a string array, or null unless the payload is exactly one UTF-8 JSON object.

    Strings are decoded; missing keys, ``null`` and unquoted ``NaN`` yield null; all other values keep their raw JSON
    text. For duplicate keys, the last value is used.
    """
    keys = list(keys)

    def parse_batch(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [
                parsed and _texts(*parsed, keys)
                for parsed in _parse_json_objects(payloads)
            ],
            pa.list_(pa.string()),
        )

    return _apply_nondeterministic_udf(parse_batch, ArrayType(StringType()), payload)


def extract_json_fields(payload: ColumnLike) -> Column:
    """Return all top-level fields in order of first appearance, with values formatted as in ``extract_json_values``."""

    def parse_batch(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [parsed and _fields(*parsed) for parsed in _parse_json_objects(payloads)],
            pa.list_(_FIELD_ARROW_TYPE),
        )

    return _apply_nondeterministic_udf(parse_batch, FIELDS_TYPE, payload)


def extract_json_types(payload: ColumnLike) -> Column:
    """Map each top-level key to the JSON type of its value; return null for a malformed payload."""

    def parse_batch(payloads: pa.Array) -> pa.Array:
        type_maps = [
            parsed and _get_member_types(*parsed)
            for parsed in _parse_json_objects(payloads)
        ]
        return pa.array(type_maps, pa.map_(pa.string(), pa.string()))

    return _apply_nondeterministic_udf(
        parse_batch, MapType(StringType(), StringType()), payload
    )


def _apply_nondeterministic_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    payload: ColumnLike,
) -> Column:
    """Apply an Arrow UDF, marked nondeterministic so the optimizer does not inline it into each filter and re-parse."""
    return arrow_udf(func, return_type).asNondeterministic()(column(payload))


def _parse_nan_constant(constant: str) -> float:
    if constant != "NaN":
        raise ValueError(f"{constant} is not JSON")
    return float(constant)


def _make_decoder() -> json.JSONDecoder:
    return json.JSONDecoder(
        parse_int=str.encode, parse_float=str.encode, parse_constant=_parse_nan_constant
    )


def _parse_json_objects(payloads: pa.Array) -> Iterator[tuple[str, dict] | None]:
    """Yield the decoded text and parsed members of each payload, or ``None`` if it is not a valid JSON object."""
    decoder = _make_decoder()

    def decode(text: str) -> object:
        try:
            return decoder.decode(text)
        except RecursionError:
            return decoder.decode(_blank_nested_values(text))

    for data in payloads.to_numpy(zero_copy_only=False):
        try:
            members = decode(text := (data or b"").decode())
        except (ValueError, RecursionError):
            members = None
        yield (text, members) if isinstance(members, dict) else None


def _blank_nested_values(text: str) -> str:
    """Replace the contents of nested arrays and objects with spaces. Supports any nesting depth.

    Each container is validated at its closing bracket, with its child containers replaced by empty arrays. Unclosed
    containers are left unchanged.
    """
    decode = _make_decoder().decode
    chars = list(text)
    stack = []
    pos = 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in ("[", "{"):
            if stack:
                stack[-1][1].append(text[pos : token.start()] + "[]")
            stack.append((pos := token.start(), []))
        elif token[0] in ("]", "}") and len(stack) > 1:
            start, fragments = stack.pop()
            decode("".join([*fragments, text[pos : token.end()]]))
            pos = token.end()
            if len(stack) == 1:
                chars[start + 1 : pos - 1] = " " * (pos - start - 2)
    return "".join(chars)


def _texts(text: str, members: dict, keys: list[str]) -> list:
    values = [
        None if isinstance(value, float) else value for value in map(members.get, keys)
    ]
    if not _TEXT_TYPES.issuperset(map(type, values)):
        raw_values = _extract_raw_values(text)
        values = [
            value if type(value) in _TEXT_TYPES else raw_values[key]
            for key, value in zip(keys, values)
        ]
    return list(map(_replace_lone_surrogates, values)) if "\\" in text else values


def _fields(text: str, members: dict) -> list[tuple]:
    keys = map(_replace_lone_surrogates, members) if "\\" in text else members
    return list(zip(keys, _texts(text, members, list(members))))


def _get_member_types(text: str, members: dict) -> dict:
    keys = map(_replace_lone_surrogates, members) if "\\" in text else members
    return dict(zip(keys, map(_JSON_TYPE_NAMES.get, map(type, members.values()))))


def _extract_raw_values(text: str) -> dict[str, str]:
    """Map each top-level key of a valid JSON object to its raw value text, keeping the last of any duplicates."""
    decoder = _make_decoder()
    blanked_text = _blank_nested_values(text)
    end = 0
    raw_values = {}
    while member := _MEMBER_START.match(text, end):
        _, end = decoder.raw_decode(blanked_text, member.end())
        raw_values[json.loads(member[1])] = text[member.end() : end]
    return raw_values


def _replace_lone_surrogates(value):
    """Replace unpaired surrogates with U+FFFD. JSON escapes can express them, but UTF-8 cannot encode them."""
    return (
        _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", value)
        if isinstance(value, str)
        else value
    )

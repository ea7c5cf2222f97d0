"""Edge-case tests for the column functions. All names and corrupted bytes are synthetic."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from bankweave.functions import encoding, json_records, lines, numbers, text
from bankweave.functions.similarity import indel_ratio, score_batch
from tests.brute_force.names import fold, score
from tests.comparing import rows_of


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression for each given value of column ``v``."""
    return lambda expression, *values: [
        value
        for (value,) in rows_of(
            spark.createDataFrame(pa.table({"v": values})).select(expression)
        )
    ]


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [
        ("BANCO ALFO", "BANCO ALFA", 90),
        ("BANCO ALAF", "BANCO ALFA", 90),
        ("BANCO SUL", "BANCO SUL X", 90),
        ("CREDITO UNIAO", "CRÉDITO UNIÃO", 2200 / 26),
        ("banco alfa", "BANCO ALFA", 10),
        ("🏦A", "🏦B", 50),
        ("", "", 100),
        ("", "A", 0),
    ],
)
def test_known_scores(left, right, expected):
    assert score_batch(
        pa.array([left, right]), pa.array([right, left])
    ).to_pylist() == [expected, expected]


_TEXTS = st.builds(str.__mul__, st.text("ab \0é🏦", max_size=40), st.integers(1, 9))


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.tuples(_TEXTS, _TEXTS), min_size=1, max_size=6))
def test_scores_match_reference_implementation(pairs):
    assert score_batch(*map(pa.array, zip(*pairs))).to_pylist() == [
        score(*pair) for pair in pairs
    ]


def test_indel_ratio_returns_null_for_null_input(evaluate):
    assert evaluate(indel_ratio("v", lit("AB")), None, "AB") == [None, 100]


def test_trim_text_modes(evaluate):
    assert [
        evaluate(text.trim_text("v", mode), "\ta\xa0")[0]
        for mode in text.TRIMMED_CODE_POINTS
    ] == ["\ta\xa0", "a\xa0", "a"]


def test_unicode_trim_and_normalization_match_reference(evaluate):
    samples = [
        f"{chr(code)}a{chr(code)}b{chr(code)}"
        for code in [*range(0xD800), *range(0xE000, 0x11000)]
    ]
    assert evaluate(text.trim_text("v", "unicode"), *samples) == [
        sample.strip() for sample in samples
    ]
    assert evaluate(text.normalize_name("v"), *samples) == list(map(fold, samples))


def test_strip_marker_removes_occurrences_in_single_pass(evaluate):
    names = (
        "A - PRUDENCIAL B - PRUDENCIAL",
        "A - Prudencial",
        "A - PRU - PRUDENCIALDENCIAL",
        None,
    )
    expected = ["A B", "A - Prudencial", "A - PRUDENCIAL", None]
    assert evaluate(text.strip_marker("v", " - PRUDENCIAL"), *names) == expected


def test_parse_number_respects_number_format(evaluate):
    lenient = numbers.parse_number("v", numbers.DECIMAL_COMMA_FORMAT, on_error="null")
    assert evaluate(lenient, " 1.234,56 ", "", "1,234.56", "12.34", "-1") == [
        1234.56,
        None,
        None,
        None,
        None,
    ]
    signed = numbers.parse_number(
        "v", numbers.NumberFormat(",", ".", signed=True), "decimal(18,2)"
    )
    assert list(map(str, evaluate(signed, "-1,234.5"))) == ["-1234.50"]


def test_parse_number_raises_on_invalid_input_by_default(evaluate):
    strict = numbers.parse_number("v", numbers.COUNT_FORMAT)
    assert evaluate(strict, " ", "1.229") == [None, 1229]
    with pytest.raises(PySparkException, match="not a number: abc"):
        evaluate(strict, "abc")


def test_fractions_compare_exactly_beyond_decimal_precision(evaluate):
    decimal_strings = "0." + "3" * 60, "0." + "3" * 60 + "4", "0", "7"
    sign = numbers.compare_with_fraction(col("v"), lit(1), lit(3))
    assert evaluate(sign, *decimal_strings) == [
        1 if Fraction(number) > Fraction(1, 3) else -1 for number in decimal_strings
    ]


def test_index_split_and_join_delimited_fields(evaluate):
    assert evaluate(lines.field_at("v", "|", 2), "a|b", 'a|"b|c"', "||") == [
        None,
        'c"',
        "",
    ]
    assert evaluate(
        lines.join_fields(lines.split_fields("v", ";"), [lit(None), lit(7)], ";"), "a;"
    ) == ["a;;;7"]


def test_unquote_line_preserves_commas(evaluate):
    quoted = "1;2,5;x", '"a,b",c', '"a""b"c"d,"e', '"' + "x," * 50_000 + '"'
    assert evaluate(lines.unquote_line("v"), *quoted) == [
        "1;2,5;x",
        "a,b,c",
        'a"bc"d,e',
        "x," * 50_000,
    ]


def test_decode_text_respects_charset(evaluate):
    charsets = encoding.WINDOWS_1252, encoding.LATIN_1, encoding.UTF_8
    decoded = [
        evaluate(encoding.decode_text("v", charset), b"\x96")[0] for charset in charsets
    ]
    assert list(map(ord, decoded)) == [0x2013, 0x96, 0xFFFD]


def test_invalid_utf8_replacement_follows_unicode_standard(evaluate):
    rng = random.Random(0)
    alphabet = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xef\xf0\xf1\xf4\xf5\xff"
    samples = [bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(20_000)]
    expected = [sample.decode(errors="replace") for sample in samples]
    assert evaluate(encoding.decode_text("v", encoding.UTF_8), *samples) == expected
    assert evaluate(encoding.is_utf8("v"), *samples) == [
        decoded.encode() == raw for decoded, raw in zip(expected, samples)
    ]


def test_json_records_write_nulls_and_accept_nan(evaluate):
    assert evaluate(json_records.to_json_record("v"), "ç", None) == [
        '{"v":"ç"}',
        '{"v":null}',
    ]
    parsed = struct(
        *json_records.from_json_record("v", StructType.fromDDL("a double, b string"))
    )
    null_record = {"a": None, "b": None}
    messages = '{"a": 5, "b": "x"}', '{"a": NaN, "b": NaN}', "{"
    assert evaluate(parsed, *messages) == [{"a": 5, "b": "x"}, null_record, null_record]


def test_extract_json_values_handles_pathological_payloads(evaluate):
    payloads = b'{"a": "\\ud800"}', b"[" * 100_000, b'{"a": ' + b"9" * 5_000 + b"}"
    assert evaluate(json_records.extract_json_values("v", ["a"]), *payloads) == [
        [chr(0xFFFD)],
        None,
        ["9" * 5_000],
    ]


def test_extract_json_values_handles_deep_nesting(spark):
    def build_nested_json(leaf):
        return '[1, {"k]": ' * 30_000 + leaf + "}]" * 30_000

    values = [
        build_nested_json('"x"'),
        build_nested_json("1 2"),
        build_nested_json("[}"),
        build_nested_json("1")[:-1],
        "[" * 60_000,
    ]
    payloads_df = spark.createDataFrame(
        [(f'{{"deep": {value}, "b": "z"}}'.encode(),) for value in values],
        "payload binary",
    )
    actual = [
        fields
        for (fields,) in payloads_df.select(
            json_records.extract_json_values("payload", ["deep", "b"])
        ).collect()
    ]
    assert actual == [[values[0], "z"], None, None, None, None]

"""Helpers for comparing results as multisets of rows, ignoring row order."""

from collections import Counter

import pyarrow as pa


def rows_of(result):
    """Return the rows of a DataFrame or Arrow table as tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(result, expected):
    actual_counts = Counter(map(_to_comparable, rows_of(result)))
    expected_counts = Counter(map(_to_comparable, expected))
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} surplus: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"
        )


def assert_same_table(result, expected):
    assert result.column_names == expected.column_names
    assert list(map(_normalize_type, result.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert_same_rows(result, rows_of(expected))


def _normalize_type(data_type):
    return (
        "list"
        if pa.types.is_list(data_type)
        else str(data_type).split("[")[0].removeprefix("large_")
    )


def _to_comparable(value):
    if isinstance(value, float):
        # Floating-point sums can land on either side of a short decimal, so shift values off the rounding boundary.
        return float(f"{value * (1 + 1e-13):.11g}")
    if isinstance(value, dict):
        return _to_comparable(list(value.items()))
    return (
        tuple(map(_to_comparable, value)) if isinstance(value, (list, tuple)) else value
    )

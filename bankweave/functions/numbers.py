"""Numbers written as text, with a decimal and a grouping separator declared per field."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    greatest,
    least,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    signum,
    substring_index,
    trim,
    when,
)

from bankweave.functions.columns import ColumnLike, column


@dataclass(frozen=True)
class NumberFormat:
    """Up to 15 digits, plain or grouped in threes, then a fraction if there is a decimal separator."""

    group: str
    decimal: str | None = None
    signed: bool = False

    @property
    def data_type(self) -> str:
        return "double" if self.decimal else "bigint"

    @property
    def pattern(self) -> str:
        sign = "[-+]?" if self.signed else ""
        fraction = rf"(?:\Q{self.decimal}\E\d+)?" if self.decimal else ""
        return rf"\A *{sign}(?:\d{{1,15}}+|\d{{1,3}}(?:\Q{self.group}\E\d{{3}}){{1,4}}){fraction} *\z"


COUNT_FORMAT = NumberFormat(group=".")
DECIMAL_COMMA_FORMAT = NumberFormat(group=".", decimal=",")
DECIMAL_POINT_FORMAT = NumberFormat(group=",", decimal=".")
NUMBER_FORMATS = {
    "count": COUNT_FORMAT,
    "comma": DECIMAL_COMMA_FORMAT,
    "point": DECIMAL_POINT_FORMAT,
}


def is_invalid_number(text: ColumnLike, notation: NumberFormat) -> Column:
    """True for text that is neither blank nor in the notation; never null."""
    text = column(text)
    return text.isNotNull() & ~text.rlike(notation.pattern) & (trim(text) != "")


def normalize_number(text: ColumnLike, notation: NumberFormat) -> Column:
    """The number as text without padding or grouping and with a decimal point; null if blank or bad."""
    text = column(text)
    digits = replace(trim(text), lit(notation.group), lit(""))
    if notation.decimal not in (None, "."):
        digits = replace(digits, lit(notation.decimal), lit("."))
    return when(text.rlike(notation.pattern), digits)


def parse_number(
    text: ColumnLike,
    notation: NumberFormat,
    data_type: str | None = None,
    on_error: Literal["fail", "null"] = "fail",
) -> Column:
    """Typed value of a number. Blank text gives null; bad text stops the job unless ``on_error`` is ``"null"``."""
    if on_error not in ("fail", "null"):
        raise ValueError(f"on_error must be 'fail' or 'null', not {on_error!r}")
    value = normalize_number(text, notation).try_cast(data_type or notation.data_type)
    if on_error == "null":
        return value
    failure = raise_error(concat(lit("not a number: "), column(text)))
    return coalesce(value, when(trim(column(text)) != "", failure))


def compare_with_fraction(
    number: Column, numerator: Column, denominator: Column
) -> Column:
    """Exact sign of ``number - numerator / denominator``, for unsigned ``plain_number`` text of any length.

    Decimals stop at 38 digits, so this is long division instead: each digit of the number is taken off the running
    remainder, and once that leaves the range from 0 to the denominator the outcome is settled. The denominator must
    be a positive whole number below 9e17.
    """

    def settled(remainder: Column) -> Column:
        return least(greatest(remainder, lit(-1)), denominator).cast("bigint")

    whole = substring_index(number, ".", 1).cast("decimal(15,0)")
    digits = regexp_extract_all(regexp_extract(number, r"\.(\d+)", 1), lit(r"\d"), 0)
    remainder = aggregate(
        digits,
        settled(numerator - whole * denominator),
        lambda rest, digit: settled(rest * 10 - digit.cast("bigint") * denominator),
    )
    return -signum(remainder).cast("int")

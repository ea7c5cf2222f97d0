"""Field definitions for delimited files: column name, header text and number format."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import get
from pyspark.sql.types import StringType, StructField, StructType

from bankweave.functions.columns import ColumnLike, column
from bankweave.functions.numbers import NumberFormat, parse_number
from bankweave.functions.text import TrimMode, empty_to_null, trim_text


@dataclass(frozen=True)
class Field:
    name: str
    header: str
    notation: NumberFormat | None = None
    trim: TrimMode | None = None


class Layout:
    """The fields of one file type, in file order."""

    def __init__(self, *fields: Field):
        self._fields = {field.name: field for field in fields}
        self.names = [field.name for field in fields]
        self.headers = [field.header for field in fields]
        self.numbers = [field for field in fields if field.notation]

    def __iter__(self) -> Iterator[Field]:
        return iter(self._fields.values())

    def __len__(self) -> int:
        return len(self._fields)

    def __getitem__(self, name: str) -> Field:
        return self._fields[name]

    def with_notation(self, name: str, number_format: NumberFormat) -> Layout:
        """Return a copy of the layout with a different number format for one field."""
        return Layout(
            *(
                self._fields | {name: replace(self[name], notation=number_format)}
            ).values()
        )

    def typed(self, name: str) -> Column:
        """Parse a raw column to its declared type. Blank and invalid numbers become null; text is unchanged."""
        number_format = self[name].notation
        return (
            parse_number(name, number_format, on_error="null").alias(name)
            if number_format
            else column(name)
        )

    def all_typed(self) -> list[Column]:
        return [self.typed(name) for name in self.names]

    def by_position(self, values: ColumnLike) -> list[Column]:
        """Map array elements to columns by position. Missing and empty elements become null; extras are dropped."""

        def extract_field(position: int, field: Field) -> Column:
            value = get(column(values), position)
            return empty_to_null(
                trim_text(value, field.trim) if field.trim else value
            ).alias(field.name)

        return [extract_field(position, field) for position, field in enumerate(self)]


def build_string_schema(names: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])

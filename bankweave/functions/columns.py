"""Column helpers. Source headers contain dots, spaces and backticks, which must be escaped so Spark does not parse them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import count
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

ColumnLike = Column | str


def column(value: ColumnLike) -> Column:
    """Return the column with this literal name. Column expressions are returned unchanged."""
    return (
        col("`" + value.replace("`", "``") + "`") if isinstance(value, str) else value
    )


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def deduplicate_column_names(
    names: Sequence[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Append the first unused numeric suffix to each duplicate or reserved name. Like Spark, this ignores case."""
    used_names = {name.lower() for name in reserved}
    input_names = {name.lower() for name in names}
    result = []
    for name in names:
        if name.lower() in used_names:
            name = next(
                f"{name}_{n}"
                for n in count(1)
                if f"{name}_{n}".lower() not in used_names | input_names
            )
        used_names.add(name.lower())
        result.append(name)
    return result

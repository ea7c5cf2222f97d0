"""Equi-joins and record enrichment from lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from bankweave.functions.columns import ColumnLike, column, deduplicate_column_names
from bankweave.operators.fields import computed_once
from bankweave.operators.ranking import first_per_key
from bankweave.operators.skew import find_hot_keys, key_hash
from bankweave.workspace import MaterializedResult, store

MATCH = "match"


def join_on(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Inner join on separately named keys, keeping the key columns of both sides.

    Duplicate keys fan out, and conflicting column names are suffixed with ``_1``. Null keys never match unless
    ``null_safe`` is set. The inputs do not need to be sorted.
    """
    right_cols = deduplicate_column_names(right.columns, left.columns)
    keys = [f"_key_{i}" for i, _ in enumerate(zip(left_keys, right_keys, strict=True))]

    def with_join_keys(df: DataFrame, source_keys: Sequence[str]) -> DataFrame:
        # Wrapping a key in a struct makes the join null-safe, because null struct fields compare as equal.
        key_exprs = (
            struct(column(key).alias("key")) if null_safe else column(key)
            for key in source_keys
        )
        return df.withColumns(dict(zip(keys, key_exprs)))

    return join_lookup(
        with_join_keys(left, left_keys),
        with_join_keys(right, right_keys).toDF(*right_cols, *keys),
        keys,
    ).drop(*keys)


def join_using(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on shared key names. Keys appear once, first; other conflicting names are suffixed with ``_1``."""
    non_key_cols = [name for name in left.columns if name not in keys]
    return join_lookup(
        left, right.toDF(*deduplicate_column_names(right.columns, non_key_cols)), keys
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | MaterializedResult,
    keys: Sequence[str],
    how: str = "inner",
    keys_as_in: DataFrame | None = None,
) -> DataFrame:
    """Join a large table to a smaller lookup table, handling skewed keys.

    The lookup is materialized first to measure its size. A small lookup is broadcast, which avoids shuffling ``rows``.
    Otherwise each hot key is salted, and only that key's lookup rows are replicated across its salt buckets. An
    ``inner`` join also salts the lookup's hot keys. The other supported join types are ``left``, ``left_semi`` and
    ``left_anti``. If ``rows`` is expensive to compute, pass a cheaper DataFrame as ``keys_as_in`` to detect hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be {how!r}")
    materialized = lookup if isinstance(lookup, MaterializedResult) else store(lookup)
    left = computed_once(rows, keys)
    right = materialized.table
    salt_cols = []
    if materialized.fits_broadcast():
        return left.join(broadcast(right), list(keys), how)

    # Hot keys are identified by hash, which depends on the data type, so cast both sides' keys to their common type.
    key_schema = (
        left.select(*map(column, keys)).union(right.select(*map(column, keys))).schema
    )
    key_exprs = [
        column(key).cast(field.dataType) for key, field in zip(keys, key_schema)
    ]
    if hot_keys := find_hot_keys(rows if keys_as_in is None else keys_as_in, key_exprs):
        salt_cols.append("_row_salt")
        left, right = _salt_join_inputs(
            left, right, _salt_bucket_count(key_exprs, hot_keys), salt_cols[-1]
        )
    if how == "inner" and (hot_keys := find_hot_keys(materialized.table, key_exprs)):
        salt_cols.append("_lookup_salt")
        right, left = _salt_join_inputs(
            right, left, _salt_bucket_count(key_exprs, hot_keys), salt_cols[-1]
        )
    return left.join(right.hint("merge"), [*keys, *salt_cols], how).drop(*salt_cols)


def lookup_first(
    records: DataFrame,
    lookup: DataFrame,
    key: str,
    lookup_key: str,
    order_by: Sequence[ColumnLike],
    how: str = "inner",
) -> DataFrame:
    """Add the first matching lookup row as the ``match`` struct, so duplicate lookup keys cause no fan-out."""
    deduped_lookup = first_per_key(lookup, [lookup_key], order_by)
    matches = deduped_lookup.select(
        column(lookup_key).alias(key), struct("*").alias(MATCH)
    )
    return join_lookup(records, matches, [key], how).select(
        *map(column, records.columns), MATCH
    )


def append_match_columns(matched: DataFrame, num_fields: int = 3) -> DataFrame:
    """Replace the ``match`` struct with its first ``num_fields`` fields, appended after the record's columns."""
    match_fields = matched.schema[MATCH].dataType.names
    if len(match_fields) < num_fields:
        raise ValueError(
            f"the lookup has {len(match_fields)} columns, but {num_fields} are to be appended"
        )
    record_cols = [name for name in matched.columns if name != MATCH]
    aliases = zip(
        match_fields, deduplicate_column_names(match_fields[:num_fields], record_cols)
    )
    return matched.select(
        *map(column, record_cols),
        *(col(MATCH)[name].alias(new_name) for name, new_name in aliases),
    )


def merge_match_columns(matched: DataFrame) -> DataFrame:
    """Merge the fields of the ``match`` struct into the record by name.

    On a name conflict the lookup value, even if null, overwrites the record's column. New columns are appended.
    """
    match_fields = matched.schema[MATCH].dataType.names
    return matched.withColumns({name: col(MATCH)[name] for name in match_fields}).drop(
        MATCH
    )


def _salt_bucket_count(keys: Sequence[Column], hot_keys: dict[int, int]) -> Column:
    buckets_by_hash = map_from_arrays(lit(list(hot_keys)), lit(list(hot_keys.values())))
    return when(
        key_hash(keys).isin(list(hot_keys)), buckets_by_hash[key_hash(keys)]
    ).otherwise(1)


def _salt_join_inputs(
    skewed_df: DataFrame, replicated_df: DataFrame, num_buckets: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the skewed side of a join and replicate the other side across the salt buckets.

    A row's salt is derived from its position in the partition, so identical rows are also spread across buckets.
    Hot-key rows are first sorted by a hash of their values, so that task retries assign the same salts.
    """
    hashable_cols = (
        to_json(struct(column(name))) if "map<" in dtype or "variant" in dtype else name
        for name, dtype in skewed_df.dtypes
    )
    sorted_df = skewed_df.sortWithinPartitions(
        when(num_buckets > 1, key_hash(list(hashable_cols)))
    )
    row_salt = pmod(xxhash64(monotonically_increasing_id()), num_buckets)
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    return sorted_df.withColumn(salt_col, row_salt), replicated_df.withColumn(
        salt_col, all_salts
    )

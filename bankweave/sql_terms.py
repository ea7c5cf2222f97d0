"""Shared SQL fragments for the ``*_SQL`` constants, which define each query's expected result in DuckDB SQL."""

from __future__ import annotations

from collections.abc import Iterable

from bankweave.domain import (
    COMPLAINTS_LAYOUT,
    MATCH_THRESHOLD,
    PUBLISHED_FILES,
    REGISTRY_MARKER,
    REPORTED_MARKER,
)
from bankweave.layout import Field

_TRIM_CHAR_CLASSES = {
    "space": " ",
    "control": r"\x00-\x20",
    "unicode": r"\x09-\x0d\x1c-\x1f\x{85}\p{Z}",
}


def format_each(template: str, names: Iterable[str], sep: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``sep``."""
    return sep.join(template.format(name) for name in names)


def nullif_empty(names: Iterable[str]) -> str:
    return format_each("nullif({0}, '') AS {0}", names)


def trim_sql(expr: str, mode: str) -> str:
    return f"regexp_replace({expr}, '^[{_TRIM_CHAR_CLASSES[mode]}]+|[{_TRIM_CHAR_CLASSES[mode]}]+$', '', 'g')"


def unmarked(expr: str, marker: str) -> str:
    return f"replace({expr}, '{marker}', '')"


def typed(field: Field, expr: str | None = None, data_type: str | None = None) -> str:
    expr = expr or field.name
    if not field.notation:
        return expr
    group_sep = field.notation.group
    decimal_sep = field.notation.decimal
    pattern = rf" *(\d{{1,15}}|\d{{1,3}}([{group_sep}]\d{{3}}){{1,4}})" + (
        rf"([{decimal_sep}]\d+)? *" if decimal_sep else " *"
    )
    normalized = f"replace(replace(trim({expr}, ' '), '{group_sep}', ''), ',', '.')"
    data_type = data_type or field.notation.data_type
    return f"CAST(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {normalized} END AS {data_type})"


def all_typed(fields: Iterable[Field]) -> str:
    return ", ".join(f"{typed(field)} AS {field.name}" for field in fields)


def score(left: str, right: str) -> str:
    """Build a SQL expression that scores name similarity from 0 to 100 by longest common subsequence (LCS).

    ``ends[k]`` is the length of the shortest prefix of ``right`` that has a common subsequence of length k with the
    part of ``left`` processed so far.
    """
    previous_end = "coalesce(ends[k - 1], 0)"
    updated_end = f"least(e, {previous_end} + nullif(instr(substr({right}, {previous_end} + 1), chr(letter[1]::INT)), 0))"
    ends = f"""list_reduce(
        list_transform(range(length({left})), lambda i: [unicode({left}[i + 1])::BIGINT]),
        lambda ends, letter: list_transform(ends, lambda e, k: {updated_end}),
        list_transform(range(length({right})), lambda i: length({right}) + 1))"""
    lcs_length = f"len(list_filter({ends}, lambda e: e <= length({right})))"
    return f"CASE WHEN {left} = {right} THEN 100 ELSE 200 * {lcs_length} / (length({left}) + length({right})) END"


def similar_pairs(
    probes_sql: str, names_sql: str, threshold: int = MATCH_THRESHOLD
) -> str:
    """Build a subquery of ``(probe, name, score)`` matches between two single-column queries.

    The byte-level edit distance is only a prefilter that prunes pairs unable to reach ``threshold``.
    """
    max_edits = f"(length(probe) + length(name)) * {100 - threshold} / 100"
    return f"""(
    WITH near AS MATERIALIZED (
        SELECT probe, name
        FROM (SELECT DISTINCT * FROM ({probes_sql})) p(probe) JOIN (SELECT DISTINCT * FROM ({names_sql})) n(name)
          ON CASE WHEN probe <> '' AND abs(length(probe) - length(name)) <= {max_edits}
             THEN levenshtein(probe, name) <= {max_edits} + strlen(probe || name) - length(probe || name) END),
    scored AS MATERIALIZED (SELECT probe, name, {score("probe", "name")} AS score FROM near)
    SELECT * FROM scored WHERE score >= {threshold})"""


def best_match_sql(
    probes_sql: str,
    table: str = "bank_lookup",
    name_column: str = "banco_ds_nome",
    key_column: str = "banco_id",
) -> str:
    """Build a subquery returning ``probe``, ``score`` and the best-matching row of ``table`` for each matched probe."""
    return f"""(
    SELECT probe, score, t.*
    FROM {similar_pairs(probes_sql, f"SELECT {name_column} FROM {table}")} JOIN {table} t ON t.{name_column} = name
    QUALIFY row_number() OVER (PARTITION BY probe ORDER BY score DESC, name, {key_column}) = 1)"""


def clean_registry_name(expr: str = "nome") -> str:
    return f"nullif({trim_sql(unmarked(expr, REGISTRY_MARKER), 'unicode')}, '')"


def clean_reported_name(expr: str = "instituicao") -> str:
    return f"nullif({trim_sql(unmarked(expr, REPORTED_MARKER), 'unicode')}, '')"


YEAR_QUARTER = r"""CASE WHEN regexp_full_match(ano, '\d{4}') AND regexp_full_match(trimestre, '[1-4]º?')
    THEN ano || '_' || trimestre[1] END"""
IS_PUBLISHED = f"source_file IN {tuple(PUBLISHED_FILES)}"
ALL_RATINGS = "(FROM ratings_base UNION ALL FROM ratings_compare)"
LOOKUP_NAMES = "SELECT banco_ds_nome FROM bank_lookup"
REPORTED_NAMES = f"SELECT {clean_reported_name()} FROM complaints"
KEYED_COMPLAINTS = f"(SELECT *, {clean_reported_name()} AS clean_name, {YEAR_QUARTER} AS year_quarter FROM complaints)"
NAME_COUNTS = f"""(
    SELECT clean_name, count(*) AS line_count FROM {KEYED_COMPLAINTS} WHERE clean_name IS NOT NULL GROUP BY 1)"""
LATEST_COMPLAINTS = f"""(
    SELECT clean_name, year_quarter, line_id, received_at, {all_typed(COMPLAINTS_LAYOUT)},
           count(*) OVER (PARTITION BY clean_name, year_quarter) AS versions
    FROM {KEYED_COMPLAINTS} WHERE clean_name IS NOT NULL AND year_quarter IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY clean_name, year_quarter ORDER BY received_at DESC, line_id DESC) = 1)"""
_BODY_FIELDS = ", ".join(
    f"nullif(split_part(message_body, ';', {position}), '') AS {name}"
    for position, name in enumerate(COMPLAINTS_LAYOUT.names, 1)
)
QUEUE_COMPLAINTS = f"""(
    SELECT *, {clean_reported_name()} AS clean_name, {YEAR_QUARTER} AS year_quarter
    FROM (SELECT message_id, sent_at, {_BODY_FIELDS}
          FROM queue_messages WHERE NOT starts_with(message_body, 'Ano;')))"""

import json
import json.decoder
import re
from collections import defaultdict
from datetime import timedelta
from typing import NamedTuple

from bankweave.domain import COMPLAINTS_LAYOUT, LOOKUP_COLUMNS
from tests.brute_force.files import pad_or_truncate_fields
from tests.brute_force.names import find_best_match, clean

_JSON_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "{": "object",
    "[": "array",
    "N": "nan",
}


class Report(NamedTuple):
    position: tuple
    time: object
    payload: bytes | None
    members: dict | None
    fields: list
    name: str | None


def parse_raw_members(payload):
    """Return the raw JSON text of each top-level member, or None if the payload is not a valid JSON object."""
    decoder = json.JSONDecoder(parse_constant={"NaN": None}.__getitem__)

    def scan_raw_value(text, start):
        _, end = decoder.raw_decode(text, start)
        return text[start:end], end

    try:
        text = payload.decode()
        if isinstance(decoder.decode(text), dict):
            return json.decoder.JSONObject(
                (text, text.index("{") + 1), True, scan_raw_value, None, None
            )[0]
    except (AttributeError, KeyError, ValueError):
        return None


def reports(tables):
    for partition, offset, time, payload in map(dict.values, tables["topic_messages"]):
        members = parse_raw_members(payload)
        raw_values = [
            (members or {}).get(header, "null") for header in COMPLAINTS_LAYOUT.headers
        ]
        fields = [
            (
                None
                if raw in ("null", "NaN", '""')
                else json.loads(raw) if raw[0] == '"' else raw
            )
            for raw in raw_values
        ]
        yield Report(
            (partition, offset), time, payload, members, fields, clean(fields[5])
        )


def parse_queue_complaints(tables):
    for message_id, time, body in map(dict.values, tables["queue_messages"]):
        if not body.startswith("Ano;"):
            yield message_id, time, pad_or_truncate_fields(body.split(";"), 14)


def quarter_key(fields):
    quarter = re.fullmatch("([0-9]{4});([1-4])º?", f"{fields[0]};{fields[1]}")
    return (
        quarter and clean(fields[5]) and (clean(fields[5]), "_".join(quarter.groups()))
    )


def lookup_as_of(lookup, changes, time=None):
    rows = {row["banco_id"]: row for row in lookup}
    for change in sorted(
        changes, key=lambda change: (change["changed_at"], change["change_id"])
    ):
        if time is None or change["changed_at"] <= time:
            rows[change["banco_id"]] = change["change_type"] != "delete" and {
                c: change[c] for c in LOOKUP_COLUMNS
            }
    return list(filter(None, rows.values()))


def enriched_messages(tables):
    lookup = tables["bank_lookup"]
    for report in reports(tables):
        if bank := find_best_match(report.name, lookup)[0]:
            yield *report.position, *report.fields, *(
                None if value == "" else value for value in bank.values()
            )


def rejects(tables):
    lookup = tables["bank_lookup"]
    for report in reports(tables):
        if not find_best_match(report.name, lookup)[0]:
            reason = (
                "bad_payload"
                if report.members is None
                else "no_match" if report.name else "no_name"
            )
            yield *report.position, reason, report.name, report.payload


def member_census(tables):
    times_by_member = defaultdict(list)
    for report in reports(tables):
        for name, raw in (report.members or {}).items():
            times_by_member[
                name, _JSON_TYPE_BY_FIRST_CHAR.get(raw[0], "number")
            ].append(report.time)
    return [
        (*member, len(times), min(times), max(times))
        for member, times in times_by_member.items()
    ]


def enriched_as_of(tables):
    lookup = tables["bank_lookup"]
    changes = tables["lookup_changes"]
    for report in reports(tables):
        bank, score = find_best_match(
            report.name, lookup_as_of(lookup, changes, report.time)
        )
        if bank:
            yield *report.position, report.name, *bank.values(), score


def recovered(tables):
    lookup = tables["bank_lookup"]
    updated_lookup = lookup_as_of(lookup, tables["lookup_changes"])
    for report in reports(tables):
        bank, score = find_best_match(report.name, updated_lookup)
        if bank and not find_best_match(report.name, lookup)[0]:
            yield *report.position, report.name, bank["banco_id"], score


def hourly_match_rates(tables):
    lookup = tables["bank_lookup"]
    flags_by_hour = defaultdict(list)
    for report in reports(tables):
        score = find_best_match(report.name, lookup)[1]
        stage_flags = (
            True,
            report.members is not None,
            bool(report.name),
            bool(score),
            score == 100,
        )
        flags_by_hour[report.time.replace(minute=0, second=0, microsecond=0)].append(
            stage_flags
        )
    for hour, flag_rows in flags_by_hour.items():
        counts = list(map(sum, zip(*flag_rows)))
        yield hour, *counts, counts[3] / counts[0]


def repeats(tables):
    messages_by_key = defaultdict(set)
    for message_id, time, fields in parse_queue_complaints(tables):
        messages_by_key[quarter_key(fields)].add((time, message_id))
    for report in reports(tables):
        key = quarter_key(report.fields)
        prior_messages = [
            message
            for message in messages_by_key[key]
            if report.time - timedelta(days=1) <= message[0] <= report.time
        ]
        if key and prior_messages:
            yield *report.position, *key, len(prior_messages), max(prior_messages)[1]


def merge_with_lookup(tables, lookup, name_column):
    ranked_lookup = [
        row | {"rank": [(value is None, value) for value in row.values()]}
        for row in lookup
    ]
    for report in reports(tables):
        if bank := find_best_match(report.name, ranked_lookup, name_column, "rank")[0]:
            message_fields = {
                name: (
                    None
                    if raw in ("null", "NaN")
                    else json.loads(raw) if raw[0] == '"' else raw
                )
                for name, raw in report.members.items()
            }
            fields = message_fields | {
                name: None if value is None else str(value)
                for name, value in bank.items()
                if name != "rank"
            }
            yield *report.position, [
                {"field_name": name, "field_value": value}
                for name, value in fields.items()
            ]


def merged_with_both_lookups(tables):
    registry = [
        {
            "segmento": row["segmento"],
            "cnpj": row["cnpj"],
            "nome": row["nome"] and row["nome"].replace(" - PRUDENCIAL", ""),
        }
        for row in tables["banks"]
    ]
    yield from (
        ("bank_lookup", *row)
        for row in merge_with_lookup(tables, tables["bank_lookup"], "banco_ds_nome")
    )
    yield from (("banks", *row) for row in merge_with_lookup(tables, registry, "nome"))


def delivery_links(tables):
    banks = tables["banks"]
    for message_id, _, body in map(dict.values, tables["queue_messages"]):
        name = (
            None
            if body.startswith("Ano;")
            else pad_or_truncate_fields(body.split(";"), 14)[5]
        )
        bank = find_best_match(name, banks, "nome", "line_id")[0]
        yield message_id, bank and bank["line_id"]


def bank_quarters(tables):
    def parse_count(text):
        is_count = re.fullmatch(
            r" *([0-9]{1,15}|[0-9]{1,3}(\.[0-9]{3}){1,4}) *", text or ""
        )
        return int(text.replace(".", "")) if is_count else None

    all_reports = [
        (
            row["received_at"],
            "file",
            row["line_id"],
            [row[n] for n in COMPLAINTS_LAYOUT.names],
        )
        for row in tables["complaints"]
    ]
    all_reports += {
        key: (time, "queue", key, fields)
        for key, time, fields in parse_queue_complaints(tables)
    }.values()
    for report in reports(tables):
        normalized_fields = report.fields[:7] + [
            text and text.removesuffix(".0") for text in report.fields[7:]
        ]
        all_reports.append((report.time, "topic", report.position, normalized_fields))

    lookup = tables["bank_lookup"]
    reports_by_bank_quarter = defaultdict(list)
    for report in all_reports:
        if (key := quarter_key(report[3])) and (
            bank := find_best_match(key[0], lookup)[0]
        ):
            reports_by_bank_quarter[bank["banco_id"], key[1]].append(report)
    for key, quarter_reports in reports_by_bank_quarter.items():
        time, channel, _, fields = max(quarter_reports, key=lambda report: report[:3])
        channel_counts = (
            sum(report[1] == name for report in quarter_reports)
            for name in ("file", "queue", "topic")
        )
        yield *key, channel, time, *(
            parse_count(fields[position]) for position in (7, 10, 11)
        ), *channel_counts

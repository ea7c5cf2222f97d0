import csv
import re
from collections import defaultdict
from itertools import zip_longest

from bankweave.domain import (
    BANKS_LAYOUT,
    COMPLAINTS_LAYOUT,
    EMPLOYERS_LAYOUT,
    REGISTRY_MARKER,
)
from tests.brute_force.names import find_best_match, clean, typed

_FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*)"|([^";\r\n]*))(;|\r\n|\r|\n|\Z)')
_TYPE_PATTERNS = {
    "empty": "(?!)",
    "bigint": "-?[0-9]{1,18}",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "string": "(?s).*",
}


def get_file_contents(tables, folder, suffix=""):
    matching_files = (
        f
        for f in tables["landing_files"]
        if folder in (None, f["folder"]) and f["file_name"].endswith(suffix)
    )
    return [(file["file_id"], file["file_bytes"]) for file in matching_files]


def is_utf8(data):
    return data.decode(errors="replace").encode() == data


def decode_cp1252(data):
    return "".join(
        bytes([byte]).decode("cp1252", "ignore") or chr(byte) for byte in data
    )


def split_nonempty_lines(text):
    return re.findall("[^\r\n]+", text)


def decode_utf8_lines(data):
    return split_nonempty_lines(data.decode("utf-8-sig", "replace"))


def pad_or_truncate_fields(fields, count):
    return [value or None for value in [*fields, *[""] * count][:count]]


def unquote_line(line):
    return ",".join(next(csv.reader([line])))


def parse_well_formed_csv(data):
    """Parse a quoted CSV file into records, header first. Return an empty list if the file is malformed."""
    if not is_utf8(data):
        return []
    text = data.decode("utf-8-sig")
    pos = 0
    records = []
    record = []
    while pos < len(text) or record:
        if not (field_match := _FIELD_PATTERN.match(text, pos)):
            return []
        record.append(
            field_match[2]
            if field_match[1] is None
            else field_match[1].replace('""', '"')
        )
        pos = field_match.end()
        if field_match[3] != ";":
            if len(record) > 1 or field_match[2] != "":
                records.append(record)
            record = []
    header = records[0] if records else [""]
    is_valid = (
        all(header)
        and len(set(header)) == len(header)
        and max(map(len, records)) == len(header)
    )
    return records if is_valid else []


def record_columns(tables):
    """Yield the file id and a mapping of column name to values for each well-formed record file."""
    for file_id, data in get_file_contents(tables, "records", ".csv"):
        if records := parse_well_formed_csv(data):
            header, rows = records[0], [
                pad_or_truncate_fields(record, len(records[0]))
                for record in records[1:]
            ]
            yield file_id, {
                name: [row[n] for row in rows] for n, name in enumerate(header)
            }


def infer_column_type(values):
    return next(
        name
        for name, pattern in _TYPE_PATTERNS.items()
        if all(re.fullmatch(pattern, value) for value in values if value)
    )


def parse_typed_lines(lines, layout, sep):
    for line_number, line in enumerate(lines[1:], 2):
        fields = line.split(sep)
        values = [
            typed(text, f.notation) if f.notation else text or None
            for f, text in zip(layout, fields)
        ]
        has_parse_error = any(
            value is None and text.strip(" ") for value, text in zip(values, fields)
        )
        if (
            len(fields) >= len(layout)
            and fields[len(layout) :] in ([], [""])
            and not has_parse_error
        ):
            yield line_number, values


def trusted_banks(tables):
    for suffix, sep in ((".csv", ";"), (".tsv", "\t")):
        for file_id, data in get_file_contents(tables, "banks", suffix):
            for line in decode_utf8_lines(data)[1:]:
                segment, cnpj, name = pad_or_truncate_fields(line.split(sep), 3)
                yield file_id, segment, cnpj, name and name.replace(REGISTRY_MARKER, "")


def trusted_employers(tables):
    for file_id, data in get_file_contents(tables, "employers", ".csv"):
        lines = [line.split("|") for line in decode_utf8_lines(data)]
        if lines[:1] == [EMPLOYERS_LAYOUT.headers]:
            yield from (
                (file_id, *pad_or_truncate_fields(fields, 22)) for fields in lines[1:]
            )


def typed_employers(tables):
    for file_id, data in get_file_contents(tables, "employers"):
        yield from (
            (file_id, line_number, *values)
            for line_number, values in parse_typed_lines(
                decode_utf8_lines(data), EMPLOYERS_LAYOUT, "|"
            )
        )


def legacy_complaints(tables):
    for file_id, data in get_file_contents(tables, "inbox"):
        yield from (
            (file_id, *values)
            for _, values in parse_typed_lines(
                split_nonempty_lines(decode_cp1252(data)), COMPLAINTS_LAYOUT, ";"
            )
        )


def quoted_complaints(tables):
    for file_id, data in get_file_contents(tables, "quoted"):
        records = parse_well_formed_csv(data)
        if all(len(record) == 14 for record in records):
            yield from (
                (file_id, *pad_or_truncate_fields(record, 14)) for record in records[1:]
            )


def quoted_fields(tables):
    for file_id, data in (
        get_file_contents(tables, "quoted")
        + get_file_contents(tables, "records")
        + get_file_contents(tables, "records/old")
    ):
        records = parse_well_formed_csv(data)
        for record_number, record in enumerate(records[1:], 2):
            yield from (
                (file_id, record_number, *field) for field in zip(records[0], record)
            )


def folder_schema(tables):
    non_null_counts = defaultdict(list)
    for _, columns in record_columns(tables):
        for name, values in columns.items():
            non_null_counts[name, infer_column_type(values)].append(
                sum(map(bool, values))
            )
    for (name, type_name), counts in non_null_counts.items():
        yield name, type_name, len(counts), sum(counts), [
            candidate
            for candidate in _TYPE_PATTERNS
            if (name, candidate) in non_null_counts
        ][-1]


def utf8_files(tables):
    for file_id, data in get_file_contents(tables, None):
        encoding, text = (
            ("utf-8", data.decode())
            if is_utf8(data)
            else ("windows-1252", decode_cp1252(data))
        )
        content = re.sub("\r\n?", "\n", text.lstrip("\ufeff"))
        yield file_id, encoding, content, len(content.encode())


def transcoded_files(tables):
    return [
        (file_id, data if is_utf8(data) else data.decode("latin-1").encode())
        for file_id, data in get_file_contents(tables, None)
    ]


def manifest(tables):
    first_file_ids = {}
    for file in sorted(
        tables["landing_files"], key=lambda file: (file["arrived_at"], file["file_id"])
    ):
        file_id, folder, name, _, data = file.values()
        data_line_count = max(len(split_nonempty_lines(data.decode("latin-1"))) - 1, 0)
        yield file_id, folder, name, len(data), data_line_count, (
            first_file_ids.get((folder, data)) if data else None
        )
        first_file_ids.setdefault((folder, data), file_id)


def header_drift(tables):
    for file_id, folder, name, _, data in map(dict.values, tables["landing_files"]):
        lines = (
            decode_utf8_lines(data)
            if is_utf8(data)
            else split_nonempty_lines(decode_cp1252(data))
        )
        sep = "|" if folder == "employers" else "\t" if name.endswith(".tsv") else ";"
        layout = {"banks": BANKS_LAYOUT, "employers": EMPLOYERS_LAYOUT}.get(
            folder, COMPLAINTS_LAYOUT
        )
        header_pairs = zip_longest(layout.headers, lines[0].split(sep) if lines else [])
        yield from (
            (file_id, n, expected, actual)
            for n, (expected, actual) in enumerate(header_pairs, 1)
            if expected != actual
        )


def inbox_lines(tables, folder="inbox"):
    for file_id, data in get_file_contents(tables, folder):
        yield from (
            (file_id, *numbered_line)
            for numbered_line in enumerate(
                split_nonempty_lines(data.decode("latin-1")), 1
            )
        )


def unquoted_lines(tables):
    return [
        (file_id, unquote_line(line)) for file_id, _, line in inbox_lines(tables, None)
    ]


def registry_lines(tables):
    return [
        (file_id, line)
        for file_id, data in get_file_contents(tables, "banks")
        for line in decode_utf8_lines(data)
    ]


def inbox_messages(tables):
    return [
        (file_id, body)
        for file_id, _, line in inbox_lines(tables)
        if (body := unquote_line(line))
    ]


def inbox_snapshot(tables):
    banks = tables["banks"]
    for _, body in inbox_messages(tables):
        fields = pad_or_truncate_fields(body.split(";"), 14)
        if not body.startswith("Ano;") and (
            bank := find_best_match(fields[5], banks, "nome", "line_id")[0]
        ):
            yield *fields, *(bank[name] or None for name in BANKS_LAYOUT.names)


def record_messages(tables):
    """Yield each message's file id, JSON members, and complaint fields as strings."""
    for file_id, columns in record_columns(tables):
        for name, values in columns.items():
            if all(re.fullmatch("[0-9]{1,15}", value) for value in values if value):
                columns[name] = [value and int(value) for value in values]
        for values in zip(*columns.values()):
            members = dict(zip(columns, values))
            yield file_id, members, [
                None if v is None else str(v)
                for v in map(members.get, COMPLAINTS_LAYOUT.headers)
            ]


def enriched_records(tables):
    lookup = tables["bank_lookup"]
    for _, _, fields in record_messages(tables):
        if bank := find_best_match(clean(fields[5]), lookup)[0]:
            yield *fields, *(None if value == "" else value for value in bank.values())


def parse_fields_leniently(line, sep):
    quoted_pattern = re.compile(f'"((?:[^"]|"")*)"(?=[{sep}]|\\Z)')
    pos = 0
    while pos <= len(line):
        quoted_match = quoted_pattern.match(line, pos)
        raw_field = quoted_match[0] if quoted_match else line[pos:].split(sep)[0]
        yield quoted_match[1].replace('""', '"') if quoted_match else raw_field
        pos += len(raw_field) + 1


def delivered_from_files(tables):
    def read_records(folder, suffix, sep, layout):
        for _, data in get_file_contents(tables, folder, suffix):
            lines = (
                decode_utf8_lines(data)
                if is_utf8(data)
                else split_nonempty_lines(decode_cp1252(data))
            )
            if layout is not EMPLOYERS_LAYOUT or lines[:1] == [
                sep.join(layout.headers)
            ]:
                yield from (
                    tuple(
                        pad_or_truncate_fields(
                            parse_fields_leniently(line, sep), len(layout)
                        )
                    )
                    for line in lines[1:]
                )

    employers_by_name = defaultdict(set)
    rated_banks_by_cnpj = defaultdict(set)
    for *ratings, name, confidence in read_records(
        "employers", ".csv", "|", EMPLOYERS_LAYOUT
    ):
        employers_by_name[name].add((*ratings, confidence))
    for segment, cnpj, name in [
        *read_records("banks", ".csv", ";", BANKS_LAYOUT),
        *read_records("banks", ".tsv", "\t", BANKS_LAYOUT),
    ]:
        if cnpj and name:
            name = name.replace(REGISTRY_MARKER, "")
            rated_banks_by_cnpj[cnpj].update(
                (name, segment, *employer) for employer in employers_by_name[name]
            )
    for line in set(read_records("inbox", ".csv", ";", COMPLAINTS_LAYOUT)):
        for bank in rated_banks_by_cnpj[line[4]]:
            yield line[4], *line[:4], *line[5:12], line[12] and line[12].strip(
                " "
            ), line[13], *bank

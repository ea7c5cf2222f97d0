"""Small test tables of schema-valid edge cases. All names, numbers and corrupted text are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from bankweave.domain import (
    BANKS_LAYOUT,
    COMPLAINTS_LAYOUT,
    EMPLOYERS_LAYOUT,
    PUBLISHED_FILES,
    REGISTRY_MARKER,
    REPORTED_MARKER,
)
from bankweave.sources.tables import SCHEMAS, table_path

START = datetime(2023, 3, 1, tzinfo=UTC)
NAMES = [
    "BANCO ALFA",
    "BANCO BETA",
    "BANCO META",
    "BANCO SUL",
    "BANCO SUL X",
    "CRÉDITO UNIÃO S.A.",
    "A",
    "12",
    "ABCDE",
    "COOPERATIVA DE CRÉDITO DO VALE VERDE",
    "COOPERATIVA DE CRÉDITO DO VALE VELHO",
    "CAIXA D'OURO – NORTE 🏦",
    'FINANCEIRA "LUA", SOL & MAR',
    "BANCO " + "MUITO LONGO DA SERRA " * 16,
    "AAAAAAAAAAAAAAAAAAAA",
    "NÃO INFORMADA",
    "BANCO \ufffdORTE",
    "BANCO 🏦ORTE",
    "BANCO NORTE",
]
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " ",
    "  x ",
    "\t",
    "\xa0",
    '"',
    '""',
    'a"b',
    '"a',
    "a,b",
    "a;b",
    "a|b",
    "a\nb",
    "a\r\nb",
    "\r",
    "a\\",
    '\\"',
    "\x00",
    "a\x00b",
    "#a",
    "null",
    "NaN",
    "\ufeffa",
    "\x1c\x85",
    "é ß ı",
    "Ano",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "  ",
    " 7 ",
    "0",
    "007",
    "1.229",
    "1229",
    "1,229",
    "1.234,56",
    "1,234.56",
    "68.0",
    "12.34",
    "-3",
    "+3",
    "1e3",
    "\t5",
    "5\n",
    "٣",
    "1.",
    ",5",
    "n/d",
    "999999999999999",
    "1000000000000000",
    "1.000.000.000.000.000",
]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(folder, tables):
    """Write all ten tables as Parquet from lists of tuples. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[type_name])
            for column, type_name in map(str.split, ddl.split(", "))
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            table_path(str(folder), name),
            row_group_size=150,
        )
    return folder


def add_typos(rng, name, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(name) + 1)
        name = (
            name[:pos]
            + rng.choice(["", "", *"AEOXÇ "])
            + name[pos + rng.randrange(2) :]
        )
    return name


def build_tables(seed=0):
    gen = _TestDataGenerator(random.Random(seed))
    base_rows = [gen.employer() for _ in range(70)]
    compare_rows = [gen.retouched(line) for line in gen.rng.sample(base_rows, 45)] + [
        gen.employer() for _ in range(15)
    ]
    queue_rows = [(n - 5, gen.time(), gen.queue_body()) for n in range(250)]
    changes = [(n, gen.time(), *gen.change()) for n in range(90)]
    payloads = [gen.payload() for _ in range(250)] + _edge_case_payloads()
    return {
        "banks": gen.numbered([("cadastro.csv", *gen.bank()) for _ in range(60)]),
        "ratings_base": gen.numbered(base_rows),
        "ratings_compare": gen.numbered(compare_rows),
        "complaints": gen.numbered(gen.complaint_lines()),
        "landing_files": gen.numbered(
            [(folder, name, gen.time(), data) for folder, name, data in gen.files()]
        ),
        "queue_messages": queue_rows + gen.rng.sample(queue_rows, 40),
        "topic_messages": [
            (n % 7 // 3, 2 * n, gen.time(), payload)
            for n, payload in enumerate(payloads)
        ],
        "bank_lookup": [(n - 2, *gen.lookup_values()) for n in range(45)],
        "lookup_changes": changes + gen.rng.sample(changes, 10),
        "name_reviews": gen.numbered([gen.review() for _ in range(150)]),
    }


class _TestDataGenerator:
    def __init__(self, rng):
        self.rng = rng

    def sometimes(self, default, edge_cases, probability=0.15):
        return (
            self.rng.choice(edge_cases) if self.rng.random() < probability else default
        )

    def numbered(self, rows):
        return [
            (n, *row)
            for n, row in zip(
                self.rng.sample(range(-3, 2 * len(rows)), len(rows)), rows
            )
        ]

    def time(self):
        return START + timedelta(
            hours=self.rng.randrange(60), microseconds=self.rng.choice([0, 0, 0, 1, -1])
        )

    def institution(self):
        """Return a random index into ``NAMES``, skewed so that index 0 gets about a third of all rows."""
        return self.sometimes(self.rng.randrange(len(NAMES)), [0], 0.3)

    def name(self, index, marker=""):
        name = add_typos(
            self.rng, NAMES[index], self.rng.choice([0, 0, 0, 0, 1, 1, 2, 4])
        )
        nested = marker[:3] + marker + marker[3:]
        variants = [
            name + marker,
            name + marker * 2,
            name + nested,
            f"\t{name}\xa0",
            f" {name} ",
            name.lower(),
            marker,
        ]
        return self.sometimes(
            self.sometimes(name, variants, 0.3), EDGE_CASE_TEXTS, 0.08
        )

    def number(self, index):
        return self.sometimes(
            str(100 + index),
            [f"00{100 + index}", "101", "12", *EDGE_CASE_NUMBERS[:8]],
            0.25,
        )

    def figure(self, field):
        integer_part = str(self.rng.choice([1, 2, 3, 4, 5, 5, 30, 900]))
        default = (
            f"{integer_part}{field.notation.decimal}{self.rng.randrange(10)}"
            if field.notation.decimal
            else integer_part
        )
        return self.sometimes(default, EDGE_CASE_NUMBERS, 0.06)

    def line(self, layout, **overrides):
        def random_value(field):
            return (
                self.figure(field)
                if field.notation
                else self.sometimes(self.rng.choice("PQ"), EDGE_CASE_TEXTS, 0.1)
            )

        return tuple(
            overrides[field.name] if field.name in overrides else random_value(field)
            for field in layout
        )

    def retouched(self, line):
        return tuple(self.sometimes(value, EDGE_CASE_NUMBERS, 0.04) for value in line)

    def segment(self):
        return self.sometimes(f"S{self.rng.randint(1, 5)}", [None, "", "s1", "unknown"])

    def bank(self):
        index = self.institution()
        return self.segment(), self.number(index), self.name(index, REGISTRY_MARKER)

    def employer(self):
        index = self.institution()
        brand = self.sometimes(
            " ".join(NAMES[index].title().split()[-2:]),
            ["Banco", "alfa ALFA", *EDGE_CASE_TEXTS],
            0.4,
        )
        return self.line(
            EMPLOYERS_LAYOUT,
            employer_name=brand,
            nome=self.name(index, REGISTRY_MARKER),
        )

    def complaint(self, **overrides):
        index = self.institution()
        edge_case_years = [None, " 2021", "2.021", "0000", "2021\n", "2023"]
        year = self.sometimes(self.rng.choice(["2021", "2022"]), edge_case_years, 0.08)
        quarter = self.sometimes(
            self.rng.choice("1234") + "º", [None, "4", "5º", "1°", "1º "], 0.08
        )
        defaults = {"ano": year, "trimestre": quarter, "cnpj_if": self.number(index)}
        return self.line(
            COMPLAINTS_LAYOUT,
            **defaults | {"instituicao": self.name(index, REPORTED_MARKER)} | overrides,
        )

    def complaint_lines(self):
        common_names = [
            *NAMES[:8],
            NAMES[0] + REPORTED_MARKER,
            REPORTED_MARKER,
            "",
            None,
        ]
        lines = [
            (file_name, START, *self.complaint(instituicao=name))
            for file_name in PUBLISHED_FILES
            for name in common_names + self.rng.sample(NAMES, 3)
        ]
        resends = [(f"reenvio_{n}.csv", self.time()) for n in range(9)]
        lines += [(*self.rng.choice(resends), *self.complaint()) for _ in range(450)]
        lines += [
            (*self.rng.choice(resends), *line[2:])
            for line in self.rng.sample(lines, 40)
        ]
        lines += [
            (*resends[0], *line[2:-2], f" {line[-2]}", line[-1]) for line in lines[:8]
        ]
        boundary_values = ["2,49", "2,51", "2,510000001", "2,489999999", "2,5"]
        fixed_counts = {"qtd_procedentes": "5", "clientes_total": "2.000.000"}
        return lines + [
            (*resends[1], *self.complaint(indice=index, **fixed_counts))
            for index in boundary_values
        ]

    def lookup_values(self):
        index = self.institution()
        return (
            self.name(index),
            self.sometimes(100 + index, [None, 101, 12, -4]),
            self.segment(),
        )

    def change(self):
        change_type = self.rng.choice(["put", "put", "delete", "DELETE"])
        bank_id = self.rng.randrange(-2, 55, 2)
        return (
            change_type,
            self.sometimes(bank_id, [0], 0.3),
            *((None,) * 3 if change_type == "delete" else self.lookup_values()),
        )

    def review(self):
        index = self.institution()
        is_match = self.rng.random() < 0.5
        names = self.name(index, REPORTED_MARKER), self.name(
            index if is_match else self.institution(), REGISTRY_MARKER
        )
        return *names, self.sometimes(int(is_match), [None, 2, -1])

    def joined(self, fields, sep):
        line = sep.join(value or "" for value in fields)
        quoted = '"' + line.replace('"', '""') + '"'
        return self.sometimes(
            line,
            [
                line + sep,
                line + sep + "x",
                line[:25],
                quoted,
                '"' + line,
                "",
                " ",
                '""',
            ],
        )

    def queue_body(self):
        return self.sometimes(
            self.joined(self.complaint(ano="2021"), ";"),
            [";".join(COMPLAINTS_LAYOUT.headers)],
            0.03,
        )

    def payload(self):
        edge_cases = [
            8.0,
            53962681.0,
            10**30,
            float("nan"),
            True,
            [1, {"a": "é"}],
            {"b": None},
        ]
        members = {
            h: self.sometimes(v, edge_cases, 0.04)
            for h, v in zip(COMPLAINTS_LAYOUT.headers, self.complaint(ano="2021"))
        }
        members |= self.sometimes(
            {}, [{"banco_ds_segmento": "X"}, {"": 1, "ano": "NaN"}, {"Ano": 2021}]
        )
        return json.dumps(members, ensure_ascii=self.rng.random() < 0.2).encode()

    def plain_file(self, headers, make_line, sep, count=12):
        lines = [
            sep.join(headers),
            *(self.joined(make_line(), sep) for _ in range(count)),
        ]
        return "".join(
            line + self.rng.choice(["\n", "\n", "\r\n", "\r", "\n\n"]) for line in lines
        )

    def quoted_file(
        self, headers=COMPLAINTS_LAYOUT.headers, count=12, width=14, end="\r\n"
    ):
        def format_field(value):
            needs_quotes = (
                any(char in value for char in '";\r\n') or self.rng.random() < 0.2
            )
            return '"' + value.replace('"', '""') + '"' if needs_quotes else value

        records = [headers, *(self.complaint()[:width] for _ in range(count))]
        return end.join(
            ";".join(format_field(value or "") for value in record)
            for record in records
        )

    def files(self):
        files, headers = [], COMPLAINTS_LAYOUT.headers
        for folder, extension, layout, make_line, sep in [
            ("banks", "csv", BANKS_LAYOUT, self.bank, ";"),
            ("banks", "tsv", BANKS_LAYOUT, self.bank, "\t"),
            ("employers", "csv", EMPLOYERS_LAYOUT, self.employer, "|"),
            ("inbox", "csv", COMPLAINTS_LAYOUT, self.complaint, ";"),
        ]:
            text = self.plain_file(layout.headers, make_line, sep)
            contents = [
                text.encode(),
                text.encode(),
                ("\ufeff" + text).encode(),
                ("\ufeff\ufeff" + text).encode(),
                ("\r\n" + text.rstrip()).encode(),
                text.encode("cp1252", "replace") + b"\x81\x96\xe2\x82",
                self.plain_file(layout.headers, make_line, sep, 150).encode(
                    "cp1252", "replace"
                ),
                self.plain_file(layout.headers[::-1], make_line, sep).encode(),
                self.plain_file([*layout.headers, ""], make_line, sep).encode(),
                sep.join(layout.headers).encode(),
                b"",
                b"",
                b"\n\r\n",
                b"\xef\xbb\xbf",
            ]
            files += [(folder, f"lote.{extension}", content) for content in contents]
            names = [
                f"_a b%[1]*:é/.{extension}",
                f".{extension}",
                "a.CSV",
                "a.csv.tmp",
                "a.gz",
                "a._COPYING_",
                "",
            ]
            files += [(folder, name, text.encode()) for name in names]
        for folder in ("records", "records/old", "quoted"):
            text = self.quoted_file()
            texts = [
                text,
                text,
                "\ufeff" + text + "\n\n",
                self.quoted_file(count=120, end="\n"),
                self.quoted_file(end="\r"),
                self.quoted_file(count=1),
                self.quoted_file(count=0),
                self.quoted_file(headers[::-1]),
                self.quoted_file(width=9),
                self.quoted_file([*headers, 'a.b `"c"\n']),
                self.quoted_file(headers[:13]),
                self.quoted_file(["Ano", *headers[:13]]),
                self.quoted_file(["", *headers[1:]]),
                text + '\n"unclosed',
                text + '\na"b',
                text + '\n"a"b',
                text + '\n""',
                "",
                "\n" * 50,
                "n;m;k\n007;-1;1.5\n;123456789012345678;2\n",
                "n;m;k\n1234567890123456;1234567890123456789;\n",
            ]
            files += [(folder, "lote.csv", text.encode()) for text in texts]
            files += [
                (folder, "lote.csv", text.encode("cp1252", "replace")),
                (folder, "lote.CSV", text.encode()),
            ]
        return files


def _edge_case_payloads():
    name_key = '"Instituição financeira"'
    texts = [
        "",
        "null",
        "[]",
        '"x"',
        "{}",
        " {} \n",
        "{} {}",
        "{}x",
        "\ufeff{}",
        "{'a': 1}",
        '{"a": 01}',
        '{"a": Infinity}',
        '{"a": "\t"}',
        '{"a": 1,}',
        f'[{{{name_key}: "BANCO ALFA"}}]',
        f'{{{name_key}: "BANCO ALFA"',
        f"{{{name_key}: 12}}",
        f'{{{name_key}: "X", {name_key}: "BANCO ALFA", "Ano": 1, "Ano": null}}',
        f'{{{name_key}: "BANCO ALFA", {name_key}: NaN}}',
        f'{{{name_key}:"BANCO ALFA","Ano":1E+2,"Tipo":[ 1.50,\nNaN ],"Trimestre":-0}}',
        f'{{{name_key}:"BANCO ALFA","Índice":"NaN","Categoria":"\\"NaN\\""}}',
    ]
    return [
        None,
        f'{{{name_key}: "BANCO ALFA"}}'.encode("latin-1"),
        "{}".encode("utf-16"),
        *map(str.encode, texts),
    ]

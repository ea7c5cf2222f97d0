"""Domain definitions for the bank data: the three file layouts, conglomerate markers, quarters and match threshold."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, when

from bankweave.functions.columns import ColumnLike
from bankweave.functions.numbers import (
    DECIMAL_COMMA_FORMAT,
    COUNT_FORMAT,
    DECIMAL_POINT_FORMAT,
)
from bankweave.functions.text import empty_to_null, strip_marker
from bankweave.layout import Field, Layout

# Minimum name similarity score for a match.
MATCH_THRESHOLD = 90

# Name markers that identify a conglomerate in the registry and in the complaint files, respectively.
REGISTRY_MARKER = " - PRUDENCIAL"
REPORTED_MARKER = " (conglomerado)"

# Placeholder reported when the sender did not know the name.
PLACEHOLDER_NAME = "NÃO INFORMADA"

# Registry size segments, largest first.
SEGMENTS = ["S1", "S2", "S3", "S4", "S5"]

# Maps each published complaint file to its quarter. All other complaint files are resends.
PUBLISHED_FILES = {
    "2021_tri_01.csv": "2021_1",
    "2021_tri_02.csv": "2021_2",
    "2021_tri_03.csv": "2021_3",
    "2021_tri_04.csv": "2021_4",
    "2022_tri_01.csv": "2022_1",
    "2022_tri_03.csv": "2022_3",
    "2022_tri_04.csv": "2022_4",
}

# Composite key of a complaint file. A file resent under the same name counts as a new file.
FILE_KEY_COLUMNS = ["source_file", "received_at"]

# Source file fields, in file order, with their standard headers.
BANKS_LAYOUT = Layout(
    Field("segmento", "Segmento"),
    Field("cnpj", "CNPJ", COUNT_FORMAT),
    Field("nome", "Nome"),
)
EMPLOYERS_LAYOUT = Layout(
    Field("employer_name", "employer_name"),
    Field("reviews_count", "reviews_count", COUNT_FORMAT),
    Field("culture_count", "culture_count", COUNT_FORMAT),
    Field("salaries_count", "salaries_count", COUNT_FORMAT),
    Field("benefits_count", "benefits_count", COUNT_FORMAT),
    Field("employer_website", "employer-website"),
    Field("employer_headquarters", "employer-headquarters"),
    Field("employer_founded", "employer-founded", DECIMAL_POINT_FORMAT),
    Field("employer_industry", "employer-industry"),
    Field("employer_revenue", "employer-revenue"),
    Field("url", "url"),
    Field("geral", "Geral", DECIMAL_POINT_FORMAT),
    Field("cultura_valores", "Cultura e valores", DECIMAL_POINT_FORMAT),
    Field("diversidade_inclusao", "Diversidade e inclusão", DECIMAL_POINT_FORMAT),
    Field("qualidade_vida", "Qualidade de vida", DECIMAL_POINT_FORMAT),
    Field("alta_lideranca", "Alta liderança", DECIMAL_POINT_FORMAT),
    Field("remuneracao_beneficios", "Remuneração e benefícios", DECIMAL_POINT_FORMAT),
    Field("oportunidades_carreira", "Oportunidades de carreira", DECIMAL_POINT_FORMAT),
    Field("recomendam_pct", "Recomendam para outras pessoas(%)", DECIMAL_POINT_FORMAT),
    Field(
        "perspectiva_pct", "Perspectiva positiva da empresa(%)", DECIMAL_POINT_FORMAT
    ),
    Field("nome", "Nome"),
    Field("match_percent", "match_percent", COUNT_FORMAT),
)
COMPLAINTS_LAYOUT = Layout(
    Field("ano", "Ano", COUNT_FORMAT),
    Field("trimestre", "Trimestre"),
    Field("categoria", "Categoria"),
    Field("tipo", "Tipo"),
    Field("cnpj_if", "CNPJ IF", COUNT_FORMAT),
    Field("instituicao", "Instituição financeira"),
    Field("indice", "Índice", DECIMAL_COMMA_FORMAT),
    Field(
        "qtd_procedentes",
        "Quantidade de reclamações reguladas procedentes",
        COUNT_FORMAT,
    ),
    Field("qtd_outras", "Quantidade de reclamações reguladas - outras", COUNT_FORMAT),
    Field("qtd_nao_reguladas", "Quantidade de reclamações não reguladas", COUNT_FORMAT),
    Field("qtd_total", "Quantidade total de reclamações", COUNT_FORMAT),
    Field("clientes_total", "Quantidade total de clientes – CCS e SCR", COUNT_FORMAT),
    Field("clientes_ccs", "Quantidade de clientes – CCS", DECIMAL_POINT_FORMAT),
    Field("clientes_scr", "Quantidade de clientes – SCR", DECIMAL_POINT_FORMAT),
)

MEASURE_COLUMNS = [
    "qtd_procedentes",
    "qtd_outras",
    "qtd_nao_reguladas",
    "qtd_total",
    "clientes_total",
    "clientes_ccs",
    "clientes_scr",
]
RATING_COLUMNS = [
    "geral",
    "cultura_valores",
    "diversidade_inclusao",
    "qualidade_vida",
    "alta_lideranca",
    "remuneracao_beneficios",
    "oportunidades_carreira",
]
PERCENTAGE_COLUMNS = ["recomendam_pct", "perspectiva_pct"]

# Columns of the trusted bank lookup table: the key, followed by the value columns.
LOOKUP_VALUE_COLUMNS = ["banco_ds_nome", "banco_nr_cnpj", "banco_ds_segmento"]
LOOKUP_COLUMNS = ["banco_id", *LOOKUP_VALUE_COLUMNS]


def clean_registry_name(name: ColumnLike = "nome") -> Column:
    """Strip the conglomerate marker and surrounding whitespace from a registry name; return null if empty."""
    return empty_to_null(strip_marker(name, REGISTRY_MARKER, "unicode"))


def clean_reported_name(name: ColumnLike = "instituicao") -> Column:
    """Strip the conglomerate marker and surrounding whitespace from a name in a complaint; return null if empty."""
    return empty_to_null(strip_marker(name, REPORTED_MARKER, "unicode"))


def year_quarter() -> Column:
    """Build a label like ``2021_3`` from the raw ``ano`` and ``trimestre`` columns; null if either is malformed."""
    year, quarter = col("ano"), col("trimestre")
    valid_quarters = [number + suffix for number in "1234" for suffix in ("", "º")]
    return when(
        quarter.isin(valid_quarters) & year.rlike(r"\A\d{4}\z"),
        concat(year, lit("_"), quarter.substr(1, 1)),
    )


def quarter_number(label: Column) -> Column:
    """Convert a quarter label to a sequential index from year 0, so ``2022_1`` is one more than ``2021_4``."""
    return label.substr(1, 4).cast("int") * 4 + label.substr(6, 1).cast("int")


def is_published() -> Column:
    """Check whether a complaint row's ``source_file`` is one of the published files."""
    return col("source_file").isin(list(PUBLISHED_FILES))

"""Column names, types and fixed parameters of the visit data model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Base visit columns of a feed record, in the order reports show them.
BASE_COLUMNS = [
    "Data",
    "ClienteId",
    "Operadora",
    "Procedimento",
    "Categoria",
    "Qtde",
    "PrecoUnitario",
    "UF",
    "Receita",
]

# Natural key of a visit: date, customer and procedure.
KEY_COLUMNS = ["Data", "ClienteId", "Procedimento"]

# Text columns that are stripped of surrounding white space on the report path.
TEXT_COLUMNS = ["ClienteId", "Operadora", "Procedimento", "Categoria", "UF"]

# Measures parsed from text.
MEASURE_COLUMNS = ["Qtde", "PrecoUnitario", "Receita"]

# Provenance columns carried by the visit feed table.
PROVENANCE_COLUMNS = ["file_name", "line_no", "source", "received_at"]

# Working decimal type of measures, and the stored money type.
WORK_DECIMAL = T.DecimalType(18, 4)
MONEY_DECIMAL = T.DecimalType(18, 2)

# Columns of the staged rows and of the stored fact.
STAGING_COLUMNS = [
    "Data",
    "ClienteId",
    "Operadora",
    "Procedimento",
    "Categoria",
    "Qtde",
    "PrecoUnitario",
    "Receita",
]
STORE_COLUMNS = ["Id", *STAGING_COLUMNS, "LoadDate"]

STORE_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("Data", T.DateType()),
        T.StructField("ClienteId", T.LongType()),
        T.StructField("Operadora", T.StringType()),
        T.StructField("Procedimento", T.StringType()),
        T.StructField("Categoria", T.StringType()),
        T.StructField("Qtde", T.IntegerType()),
        T.StructField("PrecoUnitario", MONEY_DECIMAL),
        T.StructField("Receita", MONEY_DECIMAL),
        T.StructField("LoadDate", T.TimestampNTZType()),
    ]
)

# Text widths the stored fact enforces, in characters.
STORE_WIDTHS = {"Operadora": 50, "Procedimento": 50, "Categoria": 10}

# Source folders of the feed and their rank in read order.
SOURCE_RANKS = {"sigsaude": 1, "operadoras": 2}

# Schema of the visit feed table: provenance plus every field as raw text.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        *[T.StructField(c, T.StringType()) for c in BASE_COLUMNS],
        T.StructField("Obs", T.StringType()),
    ]
)

# Default report parameters: reporting period, allow-lists and currency label.
DEFAULT_PERIOD_START = "2023-05-01"
DEFAULT_PERIOD_END = "2025-12-31"
DEFAULT_STATES = ["SP", "RJ", "MG", "PR", "RS", "BA"]
DEFAULT_CATEGORIES = ["A", "B", "C"]
CURRENCY_LABEL = "R$"

# Run time used by the registered queries, so that their results repeat.
DEFAULT_RUN_TIME = dt.datetime(2027, 6, 1, 0, 0, 0)

# Default KPI date range of the stored-fact selection.
DEFAULT_KPI_START = dt.date(2024, 1, 1)

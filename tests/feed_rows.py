"""Small made-up feed records for tests."""

from __future__ import annotations

import datetime as dt

from visitledger.schema import FEED_SCHEMA

ARRIVAL = dt.datetime(2024, 6, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def feed_row(file_name="f1.csv", line_no=2, source="sigsaude", received_at=ARRIVAL, **fields):
    values = {
        "Data": "2024-01-05",
        "ClienteId": "1",
        "Operadora": "Alfa",
        "Procedimento": "PRC0001",
        "Categoria": "A",
        "Qtde": "1",
        "PrecoUnitario": "10.00",
        "UF": "SP",
        "Receita": "",
        "Obs": None,
    }
    values.update(fields)
    return (file_name, line_no, source, received_at, *[values[c] for c in FEED_SCHEMA.fieldNames()[4:]])


def feed_df(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)

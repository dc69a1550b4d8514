"""Builders of small Bronze rows for tests (values are made up for the tests)."""

import datetime as dt

from civicflow import schema as S


def bronze_row(**values):
    row = {c: None for c in S.BRONZE_COLUMNS}
    row.update(values)
    return row


def bronze_df(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in S.BRONZE_COLUMNS) for r in rows], S.BRONZE_SCHEMA)


def ts(text):
    return dt.datetime.fromisoformat(text)

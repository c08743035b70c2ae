"""Compare a Spark result with a DuckDB statement of it, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

# Totals of floating-point amounts: their last digits depend on the order of adding.
TOTALS = {"id_amount", "reference_amount", "unmatched_amount", "total_amount"}
TABLES = ("payments", "ledger", "ref_codes", "party_products", "account_open")


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables as views under their names."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(value):
    """A hashable, engine-neutral form of one value."""
    if isinstance(value, Row):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def counted(rows, columns: list[str]) -> Counter:
    def value(column, v):
        return float(f"{v:.12g}") if column in TOTALS and v is not None else norm(v)

    return Counter(tuple(value(c, v) for c, v in zip(columns, row)) for row in rows)


def spark_rows(df: DataFrame, columns: list[str]) -> Counter:
    return counted(df.select(*columns).collect(), columns)


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, counted(rel.fetchall(), columns)


def diff(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, show: int = 3) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    columns, expected = sql_rows(con, sql)
    if sorted(columns) != sorted(df.columns):
        return f"columns differ: spark={df.columns} sql={columns}"
    got = spark_rows(df, columns)
    if got == expected:
        return None
    missing = list((expected - got).items())[:show]
    extra = list((got - expected).items())[:show]
    return (f"rows differ: spark={sum(got.values())} sql={sum(expected.values())}\n"
            f"columns={columns}\nonly in sql: {missing}\nonly in spark: {extra}")

"""Small hand-built tables for unit tests.

Rows name only the columns a test cares about; every other column is NULL.
All values are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from txnforge.schemas import LEDGER, PAYMENTS, REF_CODES


def frame(spark: SparkSession, schema: T.StructType, rows: list[dict]) -> DataFrame:
    names = schema.fieldNames()
    for row in rows:
        unknown = set(row) - set(names)
        assert not unknown, f"unknown columns {unknown}"
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], schema)


def payments(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, PAYMENTS, rows)


def ledger(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, LEDGER, rows)


def ref_codes(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Reference rows; ``fl_num`` and ``full_name`` fill the two structs."""
    out = []
    for row in rows:
        row = dict(row)
        if "fl_num" in row:
            row["source_json"] = {"fl_num": row.pop("fl_num")}
        if "full_name" in row:
            row["target_json"] = {"full_name": row.pop("full_name")}
        out.append(row)
    return frame(spark, REF_CODES, out)


def bank(code: str, name: str | None, start="2024-01-01", end="9999-12-31", source="CERTAPAY",
         typ="financial_institution_number") -> dict:
    """A reference row naming the bank of an institution code."""
    return {"typ": typ, "source_id": source, "source_cd": code, "effective_from": start,
            "effective_to": end, "fl_num": code, "full_name": name}

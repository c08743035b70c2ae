"""Bind enriched records to the 64-column transaction contract, and audit stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnforge.functions.columns import money_text, utc_date_text, utc_time_text
from txnforge.schemas import STRAY_COLUMNS, TRANSACTION_RECORD
from txnforge.sources.scan import SchemaMismatch


def _as_contract(value: Column, source: T.DataType, target: T.DataType) -> Column:
    """Doubles become two-decimal text; anything else is cast (a date to midnight)."""
    if source == target:
        return value
    if isinstance(target, T.StringType) and isinstance(source, (T.DoubleType, T.FloatType)):
        return money_text(value)
    return value.cast(target)


def check_contract(df: DataFrame, contract: T.StructType = TRANSACTION_RECORD) -> DataFrame:
    """Fail unless ``df`` has exactly the contract's names and types, in order."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in contract.fields]
    if got != want:
        diff = [(g, w) for g, w in zip(got, want) if g != w] or [("count", len(got), len(want))]
        raise SchemaMismatch(f"result does not meet the contract: {diff[:5]}")
    return df


def conform_schema(enriched: DataFrame, contract: T.StructType = TRANSACTION_RECORD) -> DataFrame:
    """Return the contract columns with contract types, in contract order.

    Each stray column replaces the contract column it stands for; doubles
    become two-decimal text, integer rates become text and the posting date
    becomes midnight of that date. Rows pass one-to-one.
    """
    folded = {target: stray for stray, target in STRAY_COLUMNS}
    types = {f.name: f.dataType for f in enriched.schema.fields}
    cols = []
    for f in contract.fields:
        source = folded.get(f.name, f.name)
        if source not in types:
            raise SchemaMismatch(f"enriched frame lacks column {source}")
        cols.append(_as_contract(F.col(source), types[source], f.dataType).alias(f.name))
    return check_contract(enriched.select(*cols), contract)


def audit_columns(run_time: dt.datetime | None = None, ts: str = "acceptance_date_time") -> list[Column]:
    """UTC date and time text of the acceptance time, and the run's update stamp.

    ``run_time`` defaults to the moment the query starts.
    """
    if run_time is None:
        stamp = F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")
    else:
        stamp = F.lit(run_time.strftime("%Y-%m-%d %H:%M:%S"))
    return [
        utc_date_text(F.col(ts)).alias("utc_txn_date"),
        utc_time_text(F.col(ts)).alias("utc_txn_time"),
        stamp.alias("row_update_date"),
    ]

"""Daily loads: enrich, conform and write transaction records.

A daily load writes one ``processing_date`` partition and replaces only
that partition when rerun; a backfill writes many dates in one job with the
same guarantee per date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnforge.config import DEFAULT_CONFIG, EnrichConfig
from txnforge.operators.conform import conform_schema
from txnforge.plans.enrich import enrich_payments, enrich_payments_for_dates
from txnforge.sources.scan import read_catalog_table, scan_table
from txnforge.sources.sink import (
    clear_partitions,
    clear_table_partitions,
    read_records,
    save_records_table,
    write_records,
)


def daily_records(
    payments: DataFrame,
    ledger: DataFrame,
    ref_codes: DataFrame,
    processing_date: dt.date | str | None = None,
    config: EnrichConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The conformed 64-column records of one processing date."""
    return conform_schema(enrich_payments(payments, ledger, ref_codes, processing_date, config))


def load_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed scans of payments, ledger and reference codes; fails on a missing column."""
    return tuple(scan_table(spark, tables_dir, t) for t in ("payments", "ledger", "ref_codes"))


def run_daily_load(
    spark: SparkSession,
    tables_dir: str,
    output: str,
    processing_date: dt.date | str,
    config: EnrichConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write one date's records under ``output``; returns the folder read back.

    With no staged payments the date's partition is replaced by an empty one.
    """
    payments, ledger, ref_codes = load_inputs(spark, tables_dir)
    _write(spark, payments, daily_records(payments, ledger, ref_codes, processing_date, config),
           output, [processing_date])
    return read_records(spark, output)


def _write(spark: SparkSession, payments: DataFrame, records: DataFrame, output: str, days) -> None:
    # Every staged payment yields at least one record per date, so records
    # are empty exactly when payments are; checking payments reads one row.
    if payments.isEmpty():
        clear_partitions(spark, output, days)
    else:
        write_records(records, output)


def run_backfill(
    spark: SparkSession,
    tables_dir: str,
    output: str,
    processing_dates: Sequence[dt.date | str],
    config: EnrichConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the records of every date in one job, one partition per date.

    Equal to one daily load per date, in any order; other dates' partitions
    stay untouched and a rerun replaces exactly the dates it covers.
    """
    payments, ledger, ref_codes = load_inputs(spark, tables_dir)
    records = conform_schema(enrich_payments_for_dates(payments, ledger, ref_codes, processing_dates, config))
    _write(spark, payments, records, output, processing_dates)
    return read_records(spark, output)


def date_range(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every date from ``first`` to ``last``, inclusive."""
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


@dataclass(frozen=True)
class CatalogNames:
    """Database and table names of the daily load's inputs and report table."""

    ledger_db: str = "aml_staging"
    ledger_table: str = "transaction_ledger"
    payments_db: str = "aml_staging"
    payments_table: str = "staged_payments"
    ref_db: str = "aml_reference"
    ref_table: str = "ref_codes"
    report_db: str = "aml_report"
    report_table: str = "transaction_records"
    account_open_db: str = "aml_registers"
    account_open_table: str = "account_open"

    def qualified(self, role: str) -> str:
        return f"`{getattr(self, role + '_db')}`.`{getattr(self, role + '_table')}`"


def run_catalog_load(
    spark: SparkSession,
    names: CatalogNames,
    processing_date: dt.date | str,
    config: EnrichConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The daily load against named catalog tables; returns the report table.

    Inputs are resolved and checked before anything is written; the report
    table is created on the first run and only the date's partition is
    replaced afterwards.
    """
    payments = read_catalog_table(spark, names.qualified("payments"), "payments")
    ledger = read_catalog_table(spark, names.qualified("ledger"), "ledger")
    ref_codes = read_catalog_table(spark, names.qualified("ref"), "ref_codes")
    records = daily_records(payments, ledger, ref_codes, processing_date, config)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{names.report_db}`")
    report = names.qualified("report")
    if spark.catalog.tableExists(report) and payments.isEmpty():
        clear_table_partitions(spark, report, [processing_date])
    else:
        save_records_table(records, report, processing_date)
    return spark.table(report)

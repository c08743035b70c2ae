"""Continuous enrichment of staged payment files as they arrive.

Payments are read as a parquet file stream under the fixed payment schema;
the ledger and reference codes are static. Each micro-batch first checks that
its files have every required column, then runs the same plan as the daily job
over the ledger rows that it can match, and writes its records as one partition
``batch=<number>`` of the output folder. A batch that is repeated after a stop
replaces its own partition, so a restarted query neither loses nor repeats a
file's rows. No state is kept across rows, so late payments are enriched like
any other.
"""

from __future__ import annotations

import datetime as dt

from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnforge.config import DEFAULT_CONFIG, EnrichConfig
from txnforge.operators.joins import fits_broadcast, ledger_match_key
from txnforge.plans.enrich import enrich_payments
from txnforge.schemas import PAYMENTS
from txnforge.sources.scan import check_files
from txnforge.sources.sink import write_records
from txnforge.streaming.file_stream import FILE, table_stream


def _check_batch(payments: DataFrame) -> None:
    """Raise ``SchemaMismatch`` if a file of this batch lacks a payment column, which would read as NULL."""

    def decoded(frames):
        for frame in frames:
            yield pd.DataFrame({"path": frame[FILE].map(unquote)})

    check_files(payments.select(FILE).distinct().mapInPandas(decoded, "path string"), PAYMENTS, "payments")


def _matching_ledger(payments: DataFrame, ledger: DataFrame, config: EnrichConfig) -> DataFrame:
    """The ledger rows that these payments can match; all of them when the payments' ids are too many to broadcast."""
    ids = payments.select(ledger_match_key(payments, config).alias("source_transaction_id")).dropna().distinct()
    return ledger.join(F.broadcast(ids), "source_transaction_id", "left_semi").select(ledger.columns) if fits_broadcast(ids, config) else ledger


def start_enrich_stream(
    spark: SparkSession,
    source: str,
    ledger: DataFrame,
    ref_codes: DataFrame,
    output: str,
    checkpoint: str,
    processing_date: dt.date | str,
    config: EnrichConfig = DEFAULT_CONFIG,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    trigger_interval: str = "1 minute",
) -> StreamingQuery:
    """Start enriching arriving payment files into ``output``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it polls for new files every ``trigger_interval``.
    """
    def write_batch(payments: DataFrame, number: int) -> None:
        payments.persist()
        try:
            _check_batch(payments)
            own = payments.drop(FILE)
            records = enrich_payments(own, _matching_ledger(own, ledger, config), ref_codes, processing_date, config)
            write_records(records.withColumn("batch", F.lit(number)), output, "batch")
        finally:
            payments.unpersist()

    writer = table_stream(spark, source, PAYMENTS, "payments", max_files_per_trigger).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()

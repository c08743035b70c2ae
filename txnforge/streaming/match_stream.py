"""Matching payments and ledger transactions as both arrive.

Both tables are read as file streams, and either side of a match may come
first. A pair needs the ledger match of the daily job and times at most
``within`` apart, so each row is held only as long as a partner may still come.
A payment is written without a ledger row once none can come any more; nothing
that was written is withdrawn.

How far the tables have arrived is judged by the latest time seen on both sides,
less the allowed ``delay``. A feed that pauses or ends doesn't move that time,
and the last payments stay held. ``declare_complete`` moves it: it records that
no row before a given time is still to come.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnforge.config import DEFAULT_CONFIG, EnrichConfig
from txnforge.operators.joins import PAYMENT_IDENTITY, ledger_match_key
from txnforge.schemas import LEDGER, PAYMENTS
from txnforge.sources.sink import write_records
from txnforge.streaming.file_stream import table_stream

PAYMENT_COLUMNS = {"src_txn_id": "string", "transaction_id": "string", "acceptance_date_time": "timestamp_ntz", "amount": "double"}
LEDGER_COLUMNS = {"ledger_txn_id": "string", "ledger_execution_local_date_time": "timestamp_ntz"}
MATCHES = ", ".join(f"{name} {kind}" for name, kind in {**PAYMENT_COLUMNS, **LEDGER_COLUMNS}.items())
PAID, BOOKED = "acceptance_date_time", "ledger_execution_local_date_time"
PAID_AT, BOOKED_AT = "_paid_at", "_booked_at"  # the same as timestamps with a zone, which watermarks need
KEY, LEDGER_KEY, SALT, LEDGER_SALT = "_key", "_ledger_key", "_salt", "_ledger_salt"
NOTICE = "until timestamp_ntz, notice string, salt int"
END_OF_FEED = dt.datetime(9000, 1, 1)


def declare_complete(spark: SparkSession, notices: str, until: dt.datetime = END_OF_FEED) -> None:
    """Record in the folder ``notices`` that all rows before ``until`` have arrived, by default that the feeds have ended.

    Do so only when the stream has read all files present: rows before ``until`` that it reads in a later batch are
    dropped as late.
    """
    spark.createDataFrame([(until, "complete", 0)], NOTICE).coalesce(1).write.mode("append").parquet(notices)


def _with_notices(rows: DataFrame, notices: DataFrame, delay: str, key: str, time: str, time_at: str, salt: str) -> DataFrame:
    """``rows`` with the time up to which they have arrived, which the notices move on.

    A notice passes through the join as a row whose key no other row has. It needs all that the join compares, since
    Spark drops rows that lack any of it before they reach the watermark. Its key and salt are read, not constants:
    in a batch of notices alone, Spark would apply a constant key as a filter to the other side too.
    """
    until = F.col("until") + F.expr(f"INTERVAL {delay}")
    notice = notices.select(F.concat(F.lit(key), "notice").alias(key), until.alias(time), until.cast("timestamp").alias(time_at), F.col("salt").alias(salt))
    return rows.unionByName(notice, allowMissingColumns=True).withWatermark(time_at, delay)


def _id_key(matched_id: Column) -> Column:
    return F.concat(F.lit("id "), matched_id)


def match_arrivals(
    payments: DataFrame, ledger: DataFrame, notices: DataFrame, within: str, delay: str, config: EnrichConfig = DEFAULT_CONFIG, salts: int = 1
) -> DataFrame:
    """Join the two streams; the result also has ``_key``, and may hold notices among its rows.

    Payments without an id or a time can't match and pass at once. ``salts`` spreads the payments that share an id
    over that many tasks, and repeats each ledger row for each of them.
    """
    paid = payments.select(
        *PAYMENT_COLUMNS, _id_key(ledger_match_key(payments, config)).alias(KEY),
        F.col(PAID).cast("timestamp").alias(PAID_AT), F.pmod(F.xxhash64(*PAYMENT_IDENTITY), F.lit(salts)).cast("int").alias(SALT),
    )
    can_match = F.col(KEY).isNotNull() & F.col(PAID).isNotNull()
    booked = ledger.select(
        F.col("txn_id").alias("ledger_txn_id"), F.col("execution_local_date_time").alias(BOOKED),
        F.col("execution_local_date_time").cast("timestamp").alias(BOOKED_AT),
        _id_key(F.col("source_transaction_id")).alias(LEDGER_KEY), F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias(LEDGER_SALT),
    ).where(F.col(LEDGER_KEY).isNotNull() & F.col(BOOKED).isNotNull())
    held = _with_notices(paid.where(can_match), notices, delay, KEY, PAID, PAID_AT, SALT)
    awaited = _with_notices(booked, notices, delay, LEDGER_KEY, BOOKED, BOOKED_AT, LEDGER_SALT)
    near = F.expr(f"{BOOKED} BETWEEN {PAID} - INTERVAL {within} AND {PAID} + INTERVAL {within}")
    # Tells Spark when to let go of rows. A day more makes up for changes of the clock in the session's time zone.
    near &= F.expr(f"{BOOKED_AT} >= {PAID_AT} - INTERVAL {within} - INTERVAL 1 day AND {BOOKED_AT} <= {PAID_AT} + INTERVAL {within} + INTERVAL 1 day")
    matched = held.join(awaited, (F.col(KEY) == F.col(LEDGER_KEY)) & (F.col(SALT) == F.col(LEDGER_SALT)) & near, "left")
    columns = [*PAYMENT_COLUMNS, *LEDGER_COLUMNS, KEY]
    return matched.select(*columns).unionByName(paid.where(~can_match).select(*PAYMENT_COLUMNS, KEY), allowMissingColumns=True)


def start_match_stream(
    spark: SparkSession,
    payments: str,
    ledger: str,
    output: str,
    checkpoint: str,
    notices: str,
    within: str = "30 days",
    delay: str = "7 days",
    config: EnrichConfig = DEFAULT_CONFIG,
    salts: int = 1,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    trigger_interval: str = "1 minute",
) -> StreamingQuery:
    """Start matching the payment and ledger files that arrive under two paths into ``output``.

    Rows more than ``delay`` behind the latest of both sides are dropped. ``notices`` is the folder of
    ``declare_complete``. Each batch is one partition of ``output``, which a batch repeated after a stop replaces, so a
    restart from ``checkpoint`` neither loses nor repeats rows. ``within``, ``delay`` and ``salts`` must stay the same
    over restarts. Files present at the start are checked for missing columns.
    """
    def write_batch(matches: DataFrame, number: int) -> None:
        own = matches.where(F.col(KEY).isNull() | F.col(KEY).startswith("id ")).drop(KEY)
        write_records(own.withColumn("batch", F.lit(number)), output, "batch")

    spark.createDataFrame([], NOTICE).write.mode("append").parquet(notices)  # a stream's folder must exist
    matches = match_arrivals(
        table_stream(spark, payments, PAYMENTS, "payments", max_files_per_trigger),
        table_stream(spark, ledger, LEDGER, "ledger", max_files_per_trigger),
        spark.readStream.schema(NOTICE).parquet(notices), within, delay, config, salts,
    )
    writer = matches.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def read_matches(spark: SparkSession, output: str) -> DataFrame:
    """What the stream has written so far."""
    return spark.read.schema(MATCHES).parquet(output).drop("batch")

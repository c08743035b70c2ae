"""Partition-replacing writes, backfills, catalog loads and the payment stream."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import norm
from txnforge.config import EnrichConfig
from txnforge.plans import daily
from txnforge.plans.enrich import enrich_payments
from txnforge.schemas import TRANSACTION_RECORD
from txnforge.sources.scan import SchemaMismatch, read_catalog_table, scan_table
from txnforge.sources.sink import read_records, save_records_table, write_records
from txnforge.streaming.enrich_stream import start_enrich_stream

D = dt.date(2024, 6, 30)
COLUMNS = TRANSACTION_RECORD.fieldNames()


def rows(df, columns=COLUMNS):
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def inputs(spark, folder):
    return daily.load_inputs(spark, folder)


@pytest.fixture(scope="module")
def expected_d(inputs):
    return rows(daily.daily_records(*inputs, D))


def dates_in(df):
    return Counter(r[0] for r in df.select("processing_date").collect())


def test_rerun_replaces_only_its_date(spark, folder, tmp_path, expected_d):
    out = str(tmp_path / "records")
    daily.run_daily_load(spark, folder, out, D - dt.timedelta(days=1))
    first = daily.run_daily_load(spark, folder, out, D)
    other = rows(first.where(F.col("processing_date") != F.lit(D)))
    again = daily.run_daily_load(spark, folder, out, D)
    assert rows(again.where(F.col("processing_date") == F.lit(D))) == expected_d
    assert rows(again.where(F.col("processing_date") != F.lit(D))) == other
    assert set(dates_in(again)) == {D, D - dt.timedelta(days=1)}


def test_failed_run_leaves_the_old_partition(spark, folder, tmp_path, inputs, expected_d):
    out = str(tmp_path / "records")
    daily.run_daily_load(spark, folder, out, D)
    # A rerun that dies part-way through its tasks (made to fail for the test).
    broken = daily.daily_records(*inputs, D).withColumn(
        "txn_id", F.when(F.col("txn_id").isNotNull() & (F.rand(7) < 0.5), F.raise_error("stopped")).otherwise(F.col("txn_id"))
    )
    with pytest.raises(Exception):
        write_records(broken, out)
    assert rows(read_records(spark, out)) == expected_d
    assert rows(daily.run_daily_load(spark, folder, out, D)) == expected_d


def test_backfill_equals_daily_runs(spark, folder, tmp_path, inputs):
    dates = daily.date_range(D - dt.timedelta(days=2), D)
    filled = daily.run_backfill(spark, folder, str(tmp_path / "backfill"), dates)
    expected = Counter()
    for day in dates:
        expected += rows(daily.daily_records(*inputs, day))
    assert rows(filled) == expected
    again = daily.run_backfill(spark, folder, str(tmp_path / "backfill"), dates[1:])
    assert rows(again) == expected


def test_catalog_load(spark, folder):
    names = daily.CatalogNames(ledger_db="t_stage", payments_db="t_pay", ref_db="t_ref", report_db="t_report",
                               account_open_db="t_open")
    for role, table in (("payments", "payments"), ("ledger", "ledger"), ("ref", "ref_codes")):
        db = getattr(names, role + "_db")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {names.qualified(role)} USING parquet "
                  f"LOCATION '{folder}/{table}.parquet'")
    daily.run_catalog_load(spark, names, D - dt.timedelta(days=1))
    daily.run_catalog_load(spark, names, D)
    report = daily.run_catalog_load(spark, names, D)
    inputs = daily.load_inputs(spark, folder)
    assert rows(report.where(F.col("processing_date") == F.lit(D))) == rows(daily.daily_records(*inputs, D))
    assert set(dates_in(report)) == {D, D - dt.timedelta(days=1)}


def test_catalog_load_keeps_other_dates_of_a_table_made_by_ddl(spark, folder):
    names = daily.CatalogNames(ledger_db="d_stage", payments_db="d_pay", ref_db="d_ref", report_db="d_report")
    for role, table in (("payments", "payments"), ("ledger", "ledger"), ("ref", "ref_codes")):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{getattr(names, role + '_db')}`")
        spark.sql(f"CREATE TABLE {names.qualified(role)} USING parquet LOCATION '{folder}/{table}.parquet'")
    fields = daily.daily_records(*daily.load_inputs(spark, folder), D).schema
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    spark.sql(f"CREATE DATABASE `{names.report_db}`")
    spark.sql(f"CREATE TABLE {names.qualified('report')} ({columns}) USING parquet PARTITIONED BY (processing_date)")
    for day in (D - dt.timedelta(days=1), D, D):
        report = daily.run_catalog_load(spark, names, day)
    assert set(dates_in(report)) == {D, D - dt.timedelta(days=1)}
    assert rows(report.where(F.col("processing_date") == F.lit(D))) == rows(daily.daily_records(*daily.load_inputs(spark, folder), D))


def test_catalog_load_with_empty_payments_empties_its_date(spark, folder, tmp_path):
    names = daily.CatalogNames(ledger_db="e_stage", payments_db="e_pay", ref_db="e_ref", report_db="e_report",
                               account_open_db="e_open")
    empty = str(tmp_path / "no_payments")
    spark.read.parquet(f"{folder}/payments.parquet").limit(0).write.parquet(empty)
    for role, location in (("payments", f"{folder}/payments.parquet"), ("ledger", f"{folder}/ledger.parquet"),
                           ("ref", f"{folder}/ref_codes.parquet")):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {getattr(names, role + '_db')}")
        spark.sql(f"CREATE TABLE {names.qualified(role)} USING parquet LOCATION '{location}'")
    daily.run_catalog_load(spark, names, D)
    daily.run_catalog_load(spark, names, D - dt.timedelta(days=1))
    spark.sql(f"DROP TABLE {names.qualified('payments')}")
    spark.sql(f"CREATE TABLE {names.qualified('payments')} USING parquet LOCATION '{empty}'")
    report = daily.run_catalog_load(spark, names, D)
    assert set(dates_in(report)) == {D - dt.timedelta(days=1)}


def test_failed_catalog_rerun_keeps_the_dates_rows(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS f_report")
    day = spark.range(10).select("id", F.lit(D).alias("processing_date"))
    save_records_table(day, "f_report.records", D)
    with pytest.raises(Exception, match="made to fail"):
        save_records_table(day.withColumn("id", F.when(F.col("id") < 5, F.col("id")).otherwise(F.raise_error(F.lit("made to fail")))), "f_report.records", D)
    assert spark.table("f_report.records").count() == 10


def test_catalog_input_with_a_part_file_that_lacks_a_column_is_refused(spark, folder, tmp_path):
    ledger = spark.read.parquet(f"{folder}/ledger.parquet")
    ledger.write.parquet(str(tmp_path / "l"))
    ledger.drop("txn_id").write.mode("append").parquet(str(tmp_path / "l"))
    spark.sql("CREATE DATABASE IF NOT EXISTS g_stage")
    spark.sql(f"CREATE TABLE g_stage.ledger ({', '.join(f'`{n}` {t}' for n, t in ledger.dtypes)}) USING parquet LOCATION '{tmp_path}/l'")
    with pytest.raises(SchemaMismatch, match="txn_id"):
        read_catalog_table(spark, "g_stage.ledger", "ledger")


def test_catalog_load_fails_on_a_missing_table(spark):
    names = daily.CatalogNames(payments_db="no_such_db", report_db="t_never")
    with pytest.raises(Exception):
        daily.run_catalog_load(spark, names, D)
    assert not spark.catalog.databaseExists("t_never")


def test_stream_restart_neither_loses_nor_repeats(spark, folder, tmp_path):
    payments = scan_table(spark, folder, "payments")
    ledger = scan_table(spark, folder, "ledger")
    ref_codes = scan_table(spark, folder, "ref_codes")
    parts = payments.randomSplit([1.0, 1.0, 1.0], seed=3)
    landing = tmp_path / "landing"
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(str(landing / f"batch{i}"))
    source = str(landing / "batch*")

    def run():
        q = start_enrich_stream(spark, source, ledger, ref_codes, out, checkpoint, D, max_files_per_trigger=1)
        q.awaitTermination()

    run()
    run()
    parts[2].coalesce(1).write.parquet(str(landing / "batch2"))
    run()
    got = spark.read.parquet(out)
    expected = enrich_payments(payments, ledger, ref_codes, D)
    assert rows(got, expected.columns) == rows(expected, expected.columns)


def test_stream_fails_on_a_later_file_that_lacks_a_column(spark, folder, tmp_path):
    payments = spark.read.parquet(f"{folder}/payments.parquet").limit(50)
    static = scan_table(spark, folder, "ledger"), scan_table(spark, folder, "ref_codes")
    landing, out, checkpoint = tmp_path / "landing zone", str(tmp_path / "out"), str(tmp_path / "checkpoint")
    payments.coalesce(1).write.parquet(str(landing))
    query = start_enrich_stream(spark, str(landing), *static, out, checkpoint, D, available_now=False, trigger_interval="1 second")
    try:
        query.processAllAvailable()
        written = spark.read.parquet(out).count()
        payments.drop("currency").coalesce(1).write.mode("append").parquet(str(landing))
        with pytest.raises(Exception, match="currency"):
            query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(out).count() == written >= 50


def test_stream_restarts_after_ledger_ids_became_hot(spark, folder, tmp_path):
    payments = scan_table(spark, folder, "payments")
    ledger = scan_table(spark, folder, "ledger")
    ref_codes = scan_table(spark, folder, "ref_codes")
    landing, out, checkpoint = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "checkpoint")
    hot = EnrichConfig(ledger_hot_key_rows=1, hot_key_sample=1.0, hot_key_buckets=2)
    for i, (part, config) in enumerate(zip(payments.randomSplit([1.0, 1.0], seed=3), [EnrichConfig(), hot])):
        part.coalesce(1).write.parquet(str(landing / f"batch{i}"))
        start_enrich_stream(spark, str(landing / "batch*"), ledger, ref_codes, out, checkpoint, D, config).awaitTermination()
    expected = enrich_payments(payments, ledger, ref_codes, D)
    assert rows(spark.read.parquet(out), expected.columns) == rows(expected, expected.columns)


def test_stream_starts_before_any_file_arrives(spark, folder, tmp_path):
    ledger = scan_table(spark, folder, "ledger")
    ref_codes = scan_table(spark, folder, "ref_codes")
    landing = tmp_path / "landing"
    landing.mkdir()
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    query = start_enrich_stream(spark, str(landing), ledger, ref_codes, out, checkpoint, D,
                                available_now=False, trigger_interval="1 second")
    try:
        scan_table(spark, folder, "payments").write.mode("append").parquet(str(landing))
        query.processAllAvailable()
    finally:
        query.stop()
    payments = scan_table(spark, folder, "payments")
    expected = enrich_payments(payments, ledger, ref_codes, D)
    assert rows(spark.read.parquet(out), expected.columns) == rows(expected, expected.columns)


def test_empty_payments_leave_an_empty_partition(spark, folder, tmp_path):
    out = str(tmp_path / "records")
    daily.run_daily_load(spark, folder, out, D)
    before = daily.run_daily_load(spark, folder, out, D - dt.timedelta(days=1))
    kept = rows(before.where(F.col("processing_date") != F.lit(D)))
    empty = tmp_path / "empty_feed"
    empty.mkdir()
    for table in ("ledger", "ref_codes"):
        spark.read.parquet(f"{folder}/{table}.parquet").write.parquet(str(empty / f"{table}.parquet"))
    spark.read.parquet(f"{folder}/payments.parquet").limit(0).write.parquet(str(empty / "payments.parquet"))
    after = daily.run_daily_load(spark, str(empty), out, D)
    assert set(dates_in(after)) == {D - dt.timedelta(days=1)}
    assert rows(after) == kept


def test_a_week_is_written_without_sorting_its_rows(spark, scratch, monkeypatch):
    spark.sql("CREATE TABLE by_date (n long, day long) USING parquet PARTITIONED BY (day)")
    plans, write = [], DataFrameWriter.parquet

    def planned(writer, path):
        plans.append(spark.sql("EXPLAIN INSERT OVERWRITE by_date SELECT id, id % 7 FROM range(70)").first()[0])
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", planned)
    try:
        write_records(spark.range(70).selectExpr("id as n", "id % 7 as day"), f"{scratch}/week", "day")
        assert len(plans) == 1 and "Sort" not in plans[0]
        assert spark.read.parquet(f"{scratch}/week").groupBy("day").count().where("count = 10").count() == 7
    finally:
        spark.sql("DROP TABLE by_date")

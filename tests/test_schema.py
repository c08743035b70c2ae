"""Typed scans reject unusable input before any task runs; outputs meet the contract."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import ledger, payments, ref_codes
from txnforge.operators.conform import conform_schema
from txnforge.plans.enrich import enrich_payments
from txnforge.schemas import ENRICHED_COLUMNS, LEDGER, PAYMENTS, REF_CODES, TRANSACTION_RECORD
from txnforge.sources.scan import SchemaMismatch, arrow_uri, conform_frame, typed_scan


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path)


def test_names_match_any_case_and_extras_are_dropped(spark, folder):
    src = payments(spark, [{"src_txn_id": "S1", "amount": 1.5, "debtor_account": "010-00162-0020036"}])
    renamed = src.select(*[F.col(c).alias(c.upper()) for c in src.columns], F.lit("x").alias("extra"))
    renamed.write.parquet(f"{folder}/p")
    got = typed_scan(spark, f"{folder}/p", PAYMENTS, "payments")
    assert got.columns == PAYMENTS.fieldNames()
    assert got.schema == PAYMENTS
    assert got.collect()[0].debtor_account == "010-00162-0020036"


def test_missing_column_fails_before_any_output(spark, folder):
    src = payments(spark, [{"src_txn_id": "S1", "amount": 1.0}]).drop("creditor_account")
    src.write.parquet(f"{folder}/p")
    with pytest.raises(SchemaMismatch, match="creditor_account"):
        typed_scan(spark, f"{folder}/p", PAYMENTS, "payments")


@pytest.mark.parametrize("lacking", ["a", "b"])
def test_one_part_file_without_a_column_fails(spark, folder, lacking):
    src = payments(spark, [{"src_txn_id": "S1", "amount": 1.0, "creditor_account": "C"}]).coalesce(1)
    for part in ("a", "b"):
        (src.drop("creditor_account") if part == lacking else src).write.parquet(f"{folder}/p 1%/{part}")
    with pytest.raises(SchemaMismatch, match="creditor_account"):
        typed_scan(spark, f"{folder}/p 1%/*", PAYMENTS, "payments")


def test_part_files_may_differ_in_case_and_lack_a_struct_field(spark, folder):
    src = ref_codes(spark, [{"typ": "x", "fl_num": "001", "full_name": "Bank"}]).coalesce(1)
    src.write.parquet(f"{folder}/r/a")
    src.withColumnRenamed("typ", "TYP").write.parquet(f"{folder}/r/b")
    assert [r.typ for r in typed_scan(spark, f"{folder}/r/*", REF_CODES, "ref_codes").collect()] == ["x", "x"]
    src.withColumn("source_json", F.struct(F.lit(1).alias("other"))).write.parquet(f"{folder}/r/c")
    with pytest.raises(SchemaMismatch, match="source_json.fl_num"):
        typed_scan(spark, f"{folder}/r/*", REF_CODES, "ref_codes")


def test_lossy_type_fails(spark):
    src = payments(spark, [{"src_txn_id": "S1"}]).withColumn("amount", F.lit("12.5"))
    with pytest.raises(SchemaMismatch, match="amount"):
        conform_frame(src, PAYMENTS, "payments")


def test_lossless_type_is_cast(spark):
    src = payments(spark, [{"src_txn_id": "S1"}]).withColumn("amount", F.lit(7).cast("int"))
    got = conform_frame(src, PAYMENTS, "payments")
    assert got.schema["amount"].dataType.typeName() == "double"
    assert got.collect()[0].amount == 7.0


def test_names_differing_only_in_case_are_ambiguous(spark):
    src = payments(spark, [{"src_txn_id": "S1", "amount": 1.0}]).select("*", F.lit("x").alias("SRC_TXN_ID"))
    with pytest.raises(SchemaMismatch, match="src_txn_id"):
        conform_frame(src, PAYMENTS, "payments")


def test_enriched_record_columns(spark):
    p = payments(spark, [{"src_txn_id": "S1", "transaction_id": "T1", "amount": 1e7}])
    l = ledger(spark, [{"txn_id": "L1", "source_transaction_id": "T1", "cad_equivalent_amt": "9.99"}])
    r = ref_codes(spark, [{"typ": "branch_transit"}])
    enriched = enrich_payments(p, l, r, "2024-06-30")
    assert enriched.columns == list(ENRICHED_COLUMNS)
    assert len(set(enriched.columns)) == 71
    types = dict(enriched.dtypes)
    assert types["orig_curr_amount"] == "double" and types["acct_to_cad_rate"] == "int"
    assert types["posting_date"] == "date" and types["processing_date"] == "date"
    row = enriched.collect()[0]
    assert row.rules_cad_equivalent_amt == "9.99"
    assert row.txn_status_code is None and row.case_cad_equivalent_amt is None


def test_conformed_record_meets_the_contract(spark):
    p = payments(spark, [{"src_txn_id": "S1", "transaction_id": "T1", "amount": 1e7, "payment_status": "ACSC",
                          "creditor_id": "CR1", "debtor_account": "D", "creditor_account": "C",
                          "fraud_check_action": "PASS"}])
    l = ledger(spark, [{"txn_id": "L1", "source_transaction_id": "T1", "txn_status_code": "old",
                        "addl_field_7": "old", "fx_rate_exchange_rate": "1.3"}])
    r = ref_codes(spark, [{"typ": "branch_transit"}])
    conformed = conform_schema(enrich_payments(p, l, r, "2024-06-30"))
    assert [(f.name, f.dataType) for f in conformed.schema.fields] == [
        (f.name, f.dataType) for f in TRANSACTION_RECORD.fields
    ]
    assert conformed.columns == LEDGER.fieldNames()
    row = conformed.collect()[0]
    assert (row.orig_curr_amount, row.cad_equivalent_amt) == ("10000000.00", "10000000.00")
    assert (row.orig_curr_cash_amount, row.case_cad_equivalent_amt, row.rules_cash_cad_equivalent_amt) == (
        "0.00", "0.00", "0.00")
    assert (row.acct_to_cad_rate, row.txn_to_acct_rate, row.txn_to_cad_rate) == ("1", "1", "1")
    assert row.txn_status_code == "ACSC" and row.fx_rate_exchange_rate is None
    assert (row.addl_field_10, row.addl_field_7, row.addl_field_8, row.addl_field_9) == ("CR1", "D", "C", "PASS")


def test_zoned_timestamps_become_utc_wall_clock(spark, folder):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
        # Stored as an instant, 2024-07-01 04:30 UTC, in a zoned timestamp column.
        zoned = payments(spark, [{"src_txn_id": "S1", "amount": 1.0}]).withColumn(
            "acceptance_date_time", F.timestamp_micros(F.lit(1719808200000000))
        )
        zoned.write.parquet(f"{folder}/zoned")
        got = typed_scan(spark, f"{folder}/zoned", PAYMENTS, "payments").collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got.acceptance_date_time == dt.datetime(2024, 7, 1, 4, 30)


def test_object_stores_are_opened_by_the_names_that_arrow_knows():
    assert arrow_uri("s3a://bucket/a b/part-0.parquet") == "s3://bucket/a%20b/part-0.parquet"
    assert arrow_uri("wasbs://box@account.blob.core.windows.net/x") == "abfss://box@account.dfs.core.windows.net/x"
    assert arrow_uri("file:/tmp/a%b") == arrow_uri("file:///tmp/a%b") == "file:///tmp/a%25b"

"""Field rules on hand-built rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import payments, ref_codes
from txnforge.config import EnrichConfig
from txnforge.functions.columns import local_date, money_text, strict_date, utc_time_text
from txnforge.operators import rules
from txnforge.operators.reference import effective_rows


def one_column(df, column):
    return [r[0] for r in df.select(column).collect()]


@pytest.mark.parametrize(
    "account, branch, number",
    [
        ("010-00162-0020036", "162", "20036"),
        ("010-00162", "162", None),
        ("010-00000-0000000", "", ""),
        ("020-00100-0010200-99", "100", "10200"),
        ("nodashes", None, None),
        ("", None, None),
        (None, None, None),
        (" 010-00162-0020036 ", "162", "20036 "),
        ("010-00162-", "162", ""),
    ],
)
def test_account_segments(spark, account, branch, number):
    df = payments(spark, [{"debtor_account": account, "creditor_account": account}])
    got = df.select(*rules.named(rules.debtor_account_keys()), *rules.named(rules.creditor_account_keys()))
    row = got.collect()[0]
    assert (row.holding_branch_key, row.account_number) == (branch, number)
    assert (row.opp_branch_key, row.opp_account_number) == (branch, number)


@pytest.mark.parametrize(
    "indicator, agent, expected",
    [
        ("CRDT", "CA000099", "R1"),
        ("CRDT", "CA000010", "S1"),
        ("CRDT", None, "S1"),
        ("C", "CA000099", "S1"),
        (" CRDT", "CA000099", "S1"),
        ("crdt", "CA000099", "S1"),
        ("DBIT", "CA000099", "S1"),
        (None, "CA000099", "S1"),
    ],
)
def test_resolve_txn_id(spark, indicator, agent, expected):
    df = payments(spark, [{"cr_dr_ind": indicator, "instructing_agent_fi": agent,
                           "account_servicer_reference": "R1", "src_txn_id": "S1"}])
    row = df.select(*rules.named(rules.resolve_txn_id())).collect()[0]
    assert row.txn_id == expected and row.source_transaction_id == expected


@pytest.mark.parametrize(
    "indicator, expected", [("CRDT", "C"), ("DBIT", "D"), ("C", None), ("D", None), ("crdt", None),
                            (" CRDT", None), ("X", None), (None, None)],
)
def test_decode_direction(spark, indicator, expected):
    df = payments(spark, [{"cr_dr_ind": indicator}])
    assert one_column(df, rules.decode_direction()["cr_dr_code"]) == [expected]


@pytest.mark.parametrize(
    "indicator, agent, flag_c, flag_crdt",
    [
        ("C", "CA000099", True, False),
        ("CRDT", "CA000099", False, True),
        ("C", "CA000010", False, False),
        ("C", "ca000010", True, False),
        ("C", None, False, False),
        (None, "CA000099", False, False),
        (" CRDT", "CA000099", False, False),
    ],
)
def test_external_credit_flags(spark, indicator, agent, flag_c, flag_crdt):
    df = payments(spark, [{"cr_dr_ind": indicator, "instructing_agent_fi": agent}])
    row = df.select(*rules.named(rules.external_credit_flags())).collect()[0]
    assert (row.external_credit_c, row.external_credit_crdt) == (flag_c, flag_crdt)


@pytest.mark.parametrize(
    "accepted, expected",
    [
        (dt.datetime(2024, 7, 1, 4, 30), dt.date(2024, 6, 30)),
        (dt.datetime(2024, 7, 1, 5, 0), dt.date(2024, 7, 1)),
        (dt.datetime(2024, 1, 1, 4, 59, 59, 999999), dt.date(2023, 12, 31)),
        (None, None),
    ],
)
def test_posting_date_fixed_offset(spark, accepted, expected):
    df = payments(spark, [{"acceptance_date_time": accepted}])
    assert one_column(df, rules.posting_date()["posting_date"]) == [expected]


def test_posting_date_ignores_session_zone(spark):
    df = payments(spark, [{"acceptance_date_time": dt.datetime(2024, 7, 1, 4, 30)}])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert one_column(df, rules.posting_date()["posting_date"]) == [dt.date(2024, 6, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_posting_date_named_zone_observes_daylight_saving(spark):
    df = payments(spark, [{"acceptance_date_time": dt.datetime(2024, 7, 1, 4, 30)}])
    got = one_column(df, local_date(F.col("acceptance_date_time"), "America/Toronto"))
    assert got == [dt.date(2024, 7, 1)]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-01", dt.date(2024, 1, 1)),
        ("2024-1-1", dt.date(2024, 1, 1)),
        (" 2024-01-01", dt.date(2024, 1, 1)),
        ("2024-01-01\t", dt.date(2024, 1, 1)),
        ("9999-12-31", dt.date(9999, 12, 31)),
        ("2024/01/01", None),
        ("20240101", None),
        ("01-01-2024", None),
        ("2024-02-30", None),
        ("2024", None),
        ("2024-01-01 junk", None),
        ("", None),
        (None, None),
    ],
)
def test_strict_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert one_column(df, strict_date(F.col("t"))) == [expected]


@pytest.mark.parametrize(
    "start, end, expected",
    [
        ("2024-06-30", "2024-06-30", True),
        ("2024-01-01", "2024-06-29", False),
        ("2024-07-01", "9999-12-31", False),
        (None, "9999-12-31", False),
        ("2024-01-01", None, False),
        ("2024-01-01", "", False),
        ("2024-01-01", "2024-02-30", False),
        (" 2024-1-1 ", "9999-12-31", True),
    ],
)
def test_effective_rows(spark, start, end, expected):
    df = ref_codes(spark, [{"effective_from": start, "effective_to": end, "effectibve_to": "1900-01-01"}])
    assert one_column(effective_rows(df, "2024-06-30"), "is_effective") == [expected]


@pytest.mark.parametrize(
    "amount, text",
    [
        (1e7, "10000000.00"),
        (0.0, "0.00"),
        (-5.0, "-5.00"),
        (1234.5, "1234.50"),
        (1.005, "1.01"),
        (-1.005, "-1.01"),
        (0.000123, "0.00"),
        (-0.001, "0.00"),
        (2.675, "2.68"),
        (None, None),
    ],
)
def test_money_text(spark, amount, text):
    df = spark.createDataFrame([(amount,)], "a double")
    assert one_column(df, money_text(F.col("a"))) == [text]


def test_utc_time_text_drops_fractions_and_keeps_null(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 7, 1, 23, 5, 9, 999999),), (None,)], "t timestamp_ntz"
    )
    assert one_column(df, utc_time_text(F.col("t"))) == ["23:05:09", None]


def test_constants_and_amounts(spark):
    df = payments(spark, [{"src_txn_id": "S1", "amount": 12.5, "currency": "usd"}])
    row = df.select(*rules.named({**rules.stamp_constants(), **rules.derive_amounts()})).collect()[0]
    assert row.orig_process_date == "YYYY-MM-DD"
    assert (row.loaded_to_cerebro, row.loaded_to_hunter, row.channel_cd, row.cash_code) == ("N", "Y", "04", "N")
    assert row.x_tran_exchange_rate is None
    assert (row.acct_curr_cd, row.orig_curr_cd) == ("usd", "usd")
    assert (row.orig_curr_amount, row.cad_equivalent_amt) == (12.5, 12.5)
    assert (row.orig_curr_cash_amount, row.cash_cad_equivalent_amt, row.rules_cash_cad_equivalent_amt) == (0.0, 0.0, 0.0)
    assert (row.acct_to_cad_rate, row.txn_to_acct_rate, row.txn_to_cad_rate) == (1, 1, 1)
    assert row.txn_curr_rate_ind == "TXN"


def test_codes_are_configurable(spark):
    config = EnrichConfig(home_institution="CA000099", txn_id_credit_code="C",
                          direction_codes=(("C", "CR"),))
    df = payments(spark, [{"cr_dr_ind": "C", "instructing_agent_fi": "CA000010",
                           "account_servicer_reference": "R1", "src_txn_id": "S1"}])
    row = df.select(*rules.named({**rules.resolve_txn_id(config), **rules.decode_direction(config)})).collect()[0]
    assert (row.txn_id, row.cr_dr_code) == ("R1", "CR")

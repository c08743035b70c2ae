"""Reconciliation reports on a few payments, with the rows they must return. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import bank, ledger, payments, ref_codes
from txnforge.operators import reconcile

NOON = dt.datetime(2024, 6, 30, 12)
DAY = NOON.date()
PAYMENTS = [
    {"src_txn_id": "known", "transaction_id": "T1", "cr_dr_ind": "CRDT", "amount": 5.0, "acceptance_date_time": NOON},
    {"src_txn_id": "unknown", "transaction_id": "", "cr_dr_ind": "CRDT", "amount": 7.0, "acceptance_date_time": NOON},
    {"src_txn_id": "by reference", "cr_dr_ind": "C", "instructing_agent_fi": "B", "account_servicer_reference": "T2", "amount": 1.0},
    {"src_txn_id": "no reference", "cr_dr_ind": "C", "instructing_agent_fi": "B", "amount": 2.0},
    {"src_txn_id": "nothing", "cr_dr_ind": "CRDT", "instructing_agent_fi": "B", "account_servicer_reference": "T2"},
]
LEDGER = [{"txn_id": str(i), "source_transaction_id": t} for i, t in enumerate(["T1", "T1", "T2", "T3", None])]


@pytest.fixture(scope="module")
def feed(spark):
    return payments(spark, PAYMENTS), ledger(spark, LEDGER)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=str)


def test_match_exceptions(feed):
    found = rows(reconcile.match_exceptions(*feed), "src_txn_id", "reason")
    assert found == [("no reference", "unknown_reference"), ("nothing", "no_id"), ("unknown", "unknown_id")]


def test_daily_match_rates(feed):
    assert rows(reconcile.daily_match_rates(*feed)) == [
        (None, "C", 0, 0.0, 0, 0.0, 1, 0.0), (None, None, 0, 0.0, 1, 1.0, 1, 2.0), (DAY, "C", 1, 5.0, 0, 0.0, 1, 7.0)]


def test_ledger_without_payment(feed):
    assert rows(reconcile.ledger_without_payment(*feed), "txn_id", "source_transaction_id") == [("3", "T3"), ("4", None)]


def test_incomplete_records(spark):
    whole = {"src_txn_id": "a", "debtor_account": "x-001-023", "cr_dr_ind": "DBIT", "acceptance_date_time": NOON}
    df = payments(spark, [whole, whole | {"src_txn_id": " ", "debtor_account": "x-1-000"}, {"cr_dr_ind": "C"}])
    found = [r.missing_fields for r in reconcile.incomplete_records(df).collect()]
    assert sorted(found, key=len) == [["account_number"], list(reconcile.REQUIRED_FIELDS)]


def test_unknown_bank_codes(spark):
    ref = ref_codes(spark, [bank("A", "Bank A"), bank("N", None), bank("N", None), bank("O", "Old", end="2024-01-02")])
    agents = [("A", "X"), ("X", "X"), ("X", "Y"), ("N", "A"), ("N", "N"), ("O", None), ("X", "O")]
    df = payments(spark, [{"instructing_agent_fi": a, "instructed_agent_fi": b} for a, b in agents])
    assert rows(reconcile.unknown_bank_codes(df, ref, "2024-06-30")) == [("N", 2), ("O", 1), ("X", 2), ("Y", 1)]

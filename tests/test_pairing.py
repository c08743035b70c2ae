"""Discrepancies, one-to-one pairs and suggestions against plain versions, on sample tables and on tables with NULLs and repeats."""

from __future__ import annotations

import pytest

from tests.plain import all_matches, assert_rows, cents, cents_of_text, dicts
from txnforge.operators import pairing
from txnforge.plans import jobs
from txnforge.sources.scan import scan_table

DIRECTION = {"CRDT": "C", "DBIT": "D"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    payments, ledger = (dicts(scan_table(spark, folder, t)) for t in ("payments", "ledger"))
    return folder, payments, ledger, all_matches(payments, ledger)


def test_match_discrepancies(spark, feed):
    folder, payments, ledger, matched = feed
    expected = []
    for i, j in matched:
        p, l = payments[i], ledger[j]
        direction = DIRECTION.get(p["cr_dr_ind"])
        flags = (cents(p["amount"]) != cents_of_text(l["orig_curr_amount"]), p["currency"] != l["orig_curr_cd"], direction != l["cr_dr_code"])
        if any(flags):
            expected.append((p["src_txn_id"], l["txn_id"], p["amount"], l["orig_curr_amount"], p["currency"], l["orig_curr_cd"], direction, l["cr_dr_code"], *flags))
    assert_rows(jobs.match_discrepancies(spark, folder), expected,
                ["src_txn_id", "ledger_txn_id", "amount", "ledger_orig_curr_amount", "currency", "ledger_orig_curr_cd", "cr_dr_code", "ledger_cr_dr_code",
                 "amount_differs", "currency_differs", "direction_differs"])


def apart(p, l):
    amount = cents_of_text(l["orig_curr_amount"])
    times = p["acceptance_date_time"], l["execution_local_date_time"]
    return None if amount is None else abs(cents(p["amount"]) - amount), None if None in times else abs(times[0] - times[1])


def test_reconcile_ledger(spark, feed):
    folder, payments, ledger, matched = feed
    last = lambda *values: tuple((v is None, v) if v is not None else (True,) for v in values)
    order = sorted(matched, key=lambda m: last(*apart(payments[m[0]], ledger[m[1]]), payments[m[0]]["src_txn_id"], ledger[m[1]]["txn_id"]))
    paid, unpaid, expected = set(), set(), []
    for i, j in order:
        if i not in paid and j not in unpaid:
            paid.add(i), unpaid.add(j)
            expected.append((payments[i]["src_txn_id"], payments[i]["amount"], ledger[j]["txn_id"], "paired"))
    expected += [(p["src_txn_id"], p["amount"], None, "payment_only") for i, p in enumerate(payments) if i not in paid]
    expected += [(None, None, l["txn_id"], "ledger_only") for j, l in enumerate(ledger) if j not in unpaid]
    assert_rows(jobs.reconcile_ledger(spark, folder), expected, ["src_txn_id", "amount", "ledger_txn_id", "status"])


@pytest.mark.parametrize("percent, days", [(1, 3), (30, 40)])
def test_suggest_ledger_matches(spark, feed, percent, days):
    folder, payments, ledger, matched = feed
    paid, unpaid = ({m[k] for m in matched} for k in (0, 1))
    expected = []
    for p in (p for i, p in enumerate(payments) if i not in paid):
        found = []
        for l in (l for j, l in enumerate(ledger) if j not in unpaid):
            if p["account_key"] is not None and p["account_key"] == l["account_key"]:
                amount, time = apart(p, l)
                if None not in (amount, time) and 100 * amount <= percent * abs(cents(p["amount"])) and time.total_seconds() <= days * 86_400:
                    found.append((amount, time, l["txn_id"] is None, l["txn_id"] or ""))
        if found:
            amount, time, missing, txn_id = min(found)
            expected.append((p["src_txn_id"], p["account_key"], p["amount"], None if missing else txn_id, amount / 100, time.total_seconds()))
    tables = [scan_table(spark, folder, t) for t in ("payments", "ledger")]
    assert_rows(pairing.suggest_ledger_matches(*tables, amount_percent=percent, days=days), expected,
                ["src_txn_id", "account_key", "amount", "ledger_txn_id", "amount_difference", "seconds_apart"])

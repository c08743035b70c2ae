"""Payments and ledger rows matched as both arrive, in small made-up files."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from tests import builders
from txnforge.streaming.match_stream import declare_complete, read_matches, start_match_stream

NOON = dt.datetime(2024, 5, 1, 12)


def at(days, seconds=0):
    return NOON + dt.timedelta(days=days, seconds=seconds)


@pytest.fixture
def feed(spark, tmp_path):
    """Functions that deliver a file to each side, and one that runs the stream and returns (payment, ledger row) pairs."""
    folders = {name: str(tmp_path / name) for name in ("payments", "ledger", "output", "checkpoint", "notices")}

    def pay(*rows):
        frame = builders.payments(spark, [dict(src_txn_id=i, transaction_id=key, acceptance_date_time=time, amount=1.0) for i, key, time in rows])
        frame.coalesce(1).write.mode("append").parquet(folders["payments"])

    def book(*rows):
        frame = builders.ledger(spark, [dict(txn_id=i, source_transaction_id=key, execution_local_date_time=time) for i, key, time in rows])
        frame.coalesce(1).write.mode("append").parquet(folders["ledger"])

    def run(**options):
        query = start_match_stream(spark, *folders.values(), within="2 days", delay="1 day", **options)
        query.awaitTermination()
        run.held = sum(state["numRowsTotal"] for state in query.lastProgress["stateOperators"]) if query.lastProgress else None
        return Counter((r.src_txn_id, r.ledger_txn_id) for r in read_matches(spark, folders["output"]).collect())

    return pay, book, run, lambda *until: declare_complete(spark, folders["notices"], *until)


def test_a_payment_waits_until_no_ledger_row_can_come(feed):
    pay, book, run, complete = feed
    pay(("early", "a", at(0)), ("first", "b", at(0)), ("no id", None, at(0)), ("no time", "b", None))
    book(("L0", "other", at(0)))
    known = [("no id", None), ("no time", None)]
    assert run() == Counter(known)
    book(("L1", "b", at(2)), ("L2", "b", at(2, 1)), ("L3", "b", None))  # two days apart, a second more, and never
    known += [("first", "L1")]
    assert run() == Counter(known)
    book(("L4", "late", at(1, 1)))  # before its payment
    pay(("second", "late", at(1, 5)))
    known += [("second", "L4")]
    assert run() == Counter(known)
    complete(at(9))  # nothing can reach the first payment now, and all held rows may go
    known += [("early", None)]
    assert run() == Counter(known)
    assert run.held <= 2  # the notices themselves
    pay(("new", "n", at(10)))
    book(("L5", "n", at(11)))
    known += [("new", "L5")]
    assert run() == Counter(known)
    assert run() == Counter(known)  # a restart without new files


def test_payments_that_share_an_id_are_spread_without_loss(feed):
    pay, book, run, complete = feed
    pay(*[(f"p{i}", "hot", at(0, i)) for i in range(40)], ("p0", "hot", at(0)), ("alone", "x", at(0)))
    book(("L1", "hot", at(0)), ("L1", "hot", at(0)), ("L2", "hot", at(1)))
    run(salts=4)
    complete()
    assert run(salts=4) == Counter([(f"p{i}", booked) for i in [*range(40), 0] for booked in ("L1", "L1", "L2")] + [("alone", None)])

"""Monitoring and bank period reports against plain versions, on sample tables and on tables with NULLs and repeats."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.builders import bank
from tests.builders import payments as payment_rows
from tests.builders import ref_codes
from tests.plain import assert_rows, cents, dicts
from txnforge.operators import bank_periods, monitoring
from txnforge.operators.party import lookup_party
from txnforge.plans import jobs
from txnforge.sources.scan import scan_table

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 5, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def registers(spark, folder):
    return [scan_table(spark, folder, t) for t in ("party_products", "account_open")]


@pytest.fixture(scope="module")
def customer_payments(spark, folder, registers):
    """Distinct payments with a customer: key, direction, cents and time."""
    keyed = {tuple(map(str, r.values())): r for r in dicts(lookup_party(scan_table(spark, folder, "payments"), *registers))}
    return [(r["ecif_composite_key"], {"CRDT": "C", "DBIT": "D"}.get(r["cr_dr_ind"]), cents(r["amount"]), r["acceptance_date_time"])
            for r in keyed.values() if r["ecif_composite_key"] is not None and r["acceptance_date_time"] is not None and cents(r["amount"]) > 0]


def grouped(links, nodes):
    """Smallest member of each node's component."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_linked_customers(spark, folder, registers):
    accounts = defaultdict(set)
    for table, names in zip(registers, (("account_number", "holding_branch_key"), ("curr_plc_acc_num", "holding_branch_key_source"))):
        for r in dicts(table):
            if r["ecif_composite_key"] is not None:
                account = (r[names[0]], r[names[1]], r["product_type_code"])
                accounts[account if None not in account else object()].add(r["ecif_composite_key"])
    roots = grouped([(min(c), x) for c in accounts.values() for x in c], set().union(*accounts.values()))
    sizes = Counter(roots.values())
    assert_rows(jobs.linked_customers(spark, folder), [(c, r, sizes[r]) for c, r in roots.items()], ["ecif_composite_key", "group_key", "group_size"])


@pytest.mark.parametrize("limit", [10_000, 1_000])
def test_split_payments(spark, folder, registers, customer_payments, limit):
    series = defaultdict(list)
    for customer, code, amount, at in customer_payments:
        if code and amount < 100 * limit:
            series[customer, code].append((at, amount))
    expected = []
    for (customer, code), rows in series.items():
        rows.sort()
        windows = [[i for i, (t, _) in enumerate(rows) if end - DAY < t <= end] for end, _ in rows]
        suspicious = [w for w in windows if sum(rows[i][1] for i in w) >= 100 * limit]
        roots = grouped([(w[0], i) for w in suspicious for i in w], {i for w in suspicious for i in w})
        for root in set(roots.values()):
            case = [rows[i] for i in roots if roots[i] == root]
            expected.append((customer, code, min(case)[0], max(case)[0], len(case), sum(a for _, a in case) / 100))
    found = monitoring.split_payments(scan_table(spark, folder, "payments"), *registers, limit=limit)
    assert_rows(found, expected, ["ecif_composite_key", "cr_dr_code", "started_at", "ended_at", "payment_count", "total_amount"])


def test_unusual_activity(spark, folder, customer_payments):
    daily = defaultdict(lambda: [0, 0])
    for customer, _, amount, at in customer_payments:
        day = daily[customer, (at - dt.timedelta(hours=5)).date()]
        day[0] += amount
        day[1] += 1
    expected = []
    for (customer, day), (total, n) in daily.items():
        before = [daily[customer, day - i * DAY][0] for i in range(1, 31) if (customer, day - i * DAY) in daily]
        if before and total > 10 * max(before):
            expected.append((customer, day, total / 100, max(before) / 100, n))
    assert expected or folder.endswith("odd")
    assert_rows(jobs.unusual_activity(spark, folder), expected, ["ecif_composite_key", "posting_date", "total_amount", "previous_highest", "payment_count"])


def test_round_trips(spark):
    local = random.Random(4)
    names = ["1-1-00", "x", "", None] + [f"1-1-{i}" for i in range(1, 20)]
    rows = [{"src_txn_id": str(i), "debtor_account": local.choice(names), "creditor_account": local.choice(names), "amount": 1.0,
             "acceptance_date_time": START + dt.timedelta(hours=6 * local.randrange(160)) if i % 20 else None} for i in range(300)]
    rows += rows[:10]
    usable = [r for r in rows if r["acceptance_date_time"] and all((r[a] or "").startswith("1-1-") and r[a] != "1-1-00" for a in ("debtor_account", "creditor_account"))]

    def trips(path):
        first, last = path[0], path[-1]
        if last["creditor_account"] == first["debtor_account"]:
            yield len(path), last["acceptance_date_time"]
        elif len(path) < 4:
            reached = [p["creditor_account"] for p in path]
            for r in usable:
                if (r["debtor_account"] == reached[-1] and r["acceptance_date_time"] > last["acceptance_date_time"]
                        and r["acceptance_date_time"] <= first["acceptance_date_time"] + 7 * DAY and r["creditor_account"] not in reached):
                    yield from trips([*path, r])

    expected = []
    for r in usable:
        found = list(trips([r])) if r["debtor_account"] != r["creditor_account"] else []
        if found:
            expected.append((r["src_txn_id"], r["debtor_account"], r["acceptance_date_time"], *min(found)))
    assert len({e[3] for e in expected}) == 3
    columns = ["src_txn_id", "debtor_account", "acceptance_date_time", "payments_in_trip", "returned_at"]
    assert_rows(monitoring.round_trips(payment_rows(spark, rows)), expected, columns)
    assert monitoring.round_trips(payment_rows(spark, [])).count() == 0


def test_name_variants(spark):
    local = random.Random(9)
    names = [None, "", "  ", "A", "b", "ab", "BA", "René  Roy", "rene\troy", " rené roy", "aab", "aba"]
    names += ["".join(local.choices("abé ", k=local.randint(1, 5))) for _ in range(150)]
    rows = [{"debtor_name": local.choice(names), "creditor_name": local.choice(names), "amount": 1.0} for _ in range(300)]
    carried = Counter(n for r in rows for n in {re.sub(r"\s+", " ", (x or "").lower()).strip() for x in (r["debtor_name"], r["creditor_name"])} - {""})

    def slips(name):
        for i in range(len(name) + 1):
            for c in {*"".join(carried)}:
                yield name[:i] + c + name[i:]
                yield name[:i] + c + name[i + 1 :]
            yield name[:i] + name[i + 1 :]
            yield name[:i] + name[i + 1 : i + 2] + name[i : i + 1] + name[i + 2 :]

    expected = [(a, b, carried[a], carried[b]) for a in carried for b in {*slips(a)} & {*carried} if a < b]
    assert_rows(monitoring.name_variants(payment_rows(spark, rows)), expected, ["name_a", "name_b", "payments_a", "payments_b"])


def test_name_variants_are_not_broadcast(spark):
    rows = [{"debtor_name": name, "amount": 1.0} for name in ("anna roy", "ana roy", "bo")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1g")  # every table is estimated to fit
    try:
        found = monitoring.name_variants(payment_rows(spark, rows))
        assert [tuple(r) for r in found.collect()] == [("ana roy", "anna roy", 1, 1)]
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_bank_periods(spark):
    rows = [bank("A", "Old", "2024-04-01", "2024-04-30"), bank("A", "New", "2024-05-03", "9999-12-31"), bank("A", "New", "2024-05-03", "9999-12-31"),
            bank("B", "One", "2024-04-01", "2024-05-10"), bank("B", "Two", "2024-05-05", "2024-05-20"), bank("B", "Three", "2024-05-08", "2024-05-12"),
            bank("B", "Late", "2024-05-21", "2024-05-20"), bank("C", "Unread", "2024/04/01", "2024-05-20"), bank("D", "Only", "2024-01-01", "2024-04-30")]
    at = lambda month, day: dt.datetime(2024, month, day, 12)
    agents = [("A", "B", at(5, 2)), ("A", "A", at(5, 2)), ("B", None, at(5, 5)), ("B", "D", at(4, 20)), ("D", "C", None), ("A", "D", at(4, 10)), ("A", "A", at(5, 4))]
    df = payment_rows(spark, [{"src_txn_id": str(i), "instructing_agent_fi": a, "instructed_agent_fi": b, "acceptance_date_time": t, "amount": 1.0}
                              for i, (a, b, t) in enumerate(agents)])
    ref = ref_codes(spark, rows)
    day = lambda month, day: dt.date(2024, month, day)
    assert_rows(bank_periods.bank_code_gaps(df, ref), [("A", "gap", day(5, 1), day(5, 2), 2), ("B", "overlap", day(5, 5), day(5, 12), 1)],
                ["fl_num", "issue", "from_date", "to_date", "payment_count"])
    names = ["cust1_bank_name", "cust2_bank_name", "cust1_name_at_posting", "cust2_name_at_posting"]
    found = bank_periods.restated_bank_names(df, ref, "2024-06-30").select("src_txn_id", "posting_date", *names)
    assert_rows(found, [("0", day(5, 2), "New", "UNKN", "UNKN", "One"), ("1", day(5, 2), "New", "New", "UNKN", "UNKN"), ("2", day(5, 5), "UNKN", "UNKN", "Two", "UNKN"),
                        ("3", day(4, 20), "UNKN", "UNKN", "One", "Only"), ("5", day(4, 10), "New", "UNKN", "Old", "Only")], ["src_txn_id", "posting_date", *names])

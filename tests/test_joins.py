"""The two join rewrites against their literal conditions.

The ledger match and the institution lookup are planned as equi-joins; here
they are compared with Spark running the literal CASE / OR conditions on the
same small tables (a brute-force nested loop), on hand-picked edge cases and
on random tables full of NULLs, blanks, repeated rows and repeated keys.
Both the broadcast path and the shuffle path of the lookups, and the salted
path for hot ledger ids, are exercised.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import bank, ledger, payments, ref_codes
from tests.compare import diff, duckdb_over
from txnforge.config import EnrichConfig
from txnforge.functions.columns import is_within
from txnforge.operators.joins import fits_broadcast, hot_ledger_ids, match_ledger
from txnforge.operators.reference import lookup_institution
from txnforge.plans.jobs import MATCH_VIEW
from txnforge.plans.sql import sql_text
from txnforge.sources.scan import scan_table

SHUFFLE = EnrichConfig(max_broadcast_rows=0)
# Every ledger id counts as hot, so every match goes through the salted join.
ALL_HOT = EnrichConfig(ledger_hot_key_rows=1, hot_key_sample=1.0, hot_key_buckets=3)
DAY = "2024-06-30"


def literal_match(p, l):
    cond = F.when(p.transaction_id.isNotNull(), p.transaction_id == l.source_transaction_id).otherwise(
        (p.cr_dr_ind == "C") & (p.instructing_agent_fi != "CA000010")
        & (p.account_servicer_reference == l.source_transaction_id)
    )
    return p.join(l, cond, "left").select(p.src_txn_id, l.txn_id.alias("ledger_txn_id"))


def literal_lookup(p, r):
    valid = is_within(F.lit(DAY).cast("date"), r.effective_from, r.effective_to)
    cond = (
        (r.source_id == "CERTAPAY") & (r.typ == "financial_institution_number") & valid
        & (p.instructing_agent_fi == r.source_json.fl_num)
    ) | (p.instructed_agent_fi == r.source_json.fl_num)
    return p.join(r, cond, "left").select(p.src_txn_id, r.target_cd.alias("ref_target_cd"))


def bag(df, *cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


EXPECTED_EDGES = Counter({
    ("by-id", "L1"): 1, ("id-unmatched", None): 1, ("blank-id", None): 1,
    ("fallback", "L2"): 1, ("fallback", "L3"): 1,
    ("crdt", None): 1, ("home", None): 1, ("no-agent", None): 1,
})


def test_match_by_id_and_fallback(spark):
    p = payments(spark, [
        {"src_txn_id": "by-id", "transaction_id": "T1", "account_servicer_reference": "R1", "cr_dr_ind": "C",
         "instructing_agent_fi": "CA000099"},
        {"src_txn_id": "id-unmatched", "transaction_id": "T9", "account_servicer_reference": "R1",
         "cr_dr_ind": "C", "instructing_agent_fi": "CA000099"},
        {"src_txn_id": "blank-id", "transaction_id": "", "account_servicer_reference": "R1", "cr_dr_ind": "C",
         "instructing_agent_fi": "CA000099"},
        {"src_txn_id": "fallback", "account_servicer_reference": "R1", "cr_dr_ind": "C",
         "instructing_agent_fi": "CA000099"},
        {"src_txn_id": "crdt", "account_servicer_reference": "R1", "cr_dr_ind": "CRDT",
         "instructing_agent_fi": "CA000099"},
        {"src_txn_id": "home", "account_servicer_reference": "R1", "cr_dr_ind": "C",
         "instructing_agent_fi": "CA000010"},
        {"src_txn_id": "no-agent", "account_servicer_reference": "R1", "cr_dr_ind": "C"},
    ])
    l = ledger(spark, [
        {"txn_id": "L1", "source_transaction_id": "T1"},
        {"txn_id": "L2", "source_transaction_id": "R1"},
        {"txn_id": "L3", "source_transaction_id": "R1"},
    ])
    for config in (EnrichConfig(), ALL_HOT):
        got = bag(match_ledger(p, l, config), "src_txn_id", "ledger_txn_id")
        assert got == EXPECTED_EDGES


def test_repeated_rows_multiply(spark):
    row = {"src_txn_id": "S", "transaction_id": "T1"}
    p = payments(spark, [row, row])
    l = ledger(spark, [{"txn_id": "L1", "source_transaction_id": "T1"}] * 3)
    for config in (EnrichConfig(), ALL_HOT):
        assert bag(match_ledger(p, l, config), "src_txn_id", "ledger_txn_id") == Counter({("S", "L1"): 6})


def test_hot_ids_are_found_from_the_ledger(spark):
    l = ledger(spark, [{"source_transaction_id": "T1"}] * 5 + [{"source_transaction_id": "T2"}, {}])
    config = EnrichConfig(ledger_hot_key_rows=4, hot_key_sample=1.0)
    assert sorted(r.hot_id for r in hot_ledger_ids(l, config).collect()) == ["T1"]


def test_hot_path_matches_oracle_on_odd_tables(spark, data_root):
    folder = f"{data_root}/odd"
    p, l = scan_table(spark, folder, "payments"), scan_table(spark, folder, "ledger")
    config = EnrichConfig(ledger_hot_key_rows=2, hot_key_sample=1.0, hot_key_buckets=4)
    got = match_ledger(p, l, config).select(*MATCH_VIEW)
    assert diff(got, duckdb_over(folder), sql_text("match_ledger")) is None


def test_lookup_arms(spark):
    p = payments(spark, [
        {"src_txn_id": "guard-fails", "instructing_agent_fi": "CA000001", "instructed_agent_fi": "CA000000"},
        {"src_txn_id": "unguarded", "instructing_agent_fi": "CA000000", "instructed_agent_fi": "CA000001"},
        {"src_txn_id": "two-rows", "instructing_agent_fi": "CA000002", "instructed_agent_fi": "CA000003"},
        {"src_txn_id": "same-row", "instructing_agent_fi": "CA000002", "instructed_agent_fi": "CA000002"},
        {"src_txn_id": "nothing", "instructing_agent_fi": None, "instructed_agent_fi": "CA999999"},
    ])
    r = ref_codes(spark, [
        {**bank("CA000001", "expired", end="2024-06-29"), "target_cd": "expired"},
        {**bank("CA000002", "two"), "target_cd": "two"},
        {**bank("CA000003", "three", typ="branch_transit"), "target_cd": "three"},
    ])
    for config in (EnrichConfig(), SHUFFLE):
        got = bag(lookup_institution(p, r, DAY, config), "src_txn_id", "ref_target_cd")
        assert got == Counter({
            ("guard-fails", None): 1, ("unguarded", "expired"): 1,
            ("two-rows", "two"): 1, ("two-rows", "three"): 1,
            ("same-row", "two"): 1, ("nothing", None): 1,
        })


codes = st.sampled_from([None, "", "T1", "T2", "R1", "R2", " T1"])
agents = st.sampled_from([None, "CA000010", "CA000020", "CA000030", "ca000020"])
indicators = st.sampled_from([None, "C", "CRDT", "c", "DBIT"])
dates = st.sampled_from([None, "", "2024-01-01", "2024-06-30", "2024-07-01", "2024/01/01", "9999-12-31"])

payment_rows = st.lists(
    st.fixed_dictionaries({
        "transaction_id": codes, "account_servicer_reference": codes, "cr_dr_ind": indicators,
        "instructing_agent_fi": agents, "instructed_agent_fi": agents,
    }),
    min_size=1, max_size=12,
)
ledger_rows = st.lists(st.fixed_dictionaries({"source_transaction_id": codes}), max_size=10)
ref_rows = st.lists(
    st.fixed_dictionaries({
        "typ": st.sampled_from(["financial_institution_number", "source_system", None]),
        "source_id": st.sampled_from(["CERTAPAY", "OTHER", None]),
        "effective_from": dates, "effective_to": dates, "fl_num": agents,
    }),
    max_size=10,
)


def _label(rows, prefix, field):
    # Repeat the first row (under a new label) so that repeated keys are always present.
    rows = rows + rows[:1]
    return [{**row, field: f"{prefix}{i}"} for i, row in enumerate(rows)]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(payment_rows, ledger_rows)
def test_match_ledger_equals_literal_join(spark, prow, lrow):
    p = payments(spark, _label(prow, "S", "src_txn_id"))
    l = ledger(spark, [{**row, "txn_id": f"L{i}"} for i, row in enumerate(lrow)] or [{"txn_id": "L"}])
    expected = bag(literal_match(p, l), "src_txn_id", "ledger_txn_id")
    for config in (EnrichConfig(), ALL_HOT):
        assert bag(match_ledger(p, l, config), "src_txn_id", "ledger_txn_id") == expected


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(payment_rows, ref_rows)
def test_lookup_institution_equals_literal_join(spark, prow, rrow):
    p = payments(spark, _label(prow, "S", "src_txn_id"))
    r = ref_codes(spark, _label(rrow, "V", "target_cd") if rrow else [{"target_cd": "V"}])
    expected = bag(literal_lookup(p, r), "src_txn_id", "ref_target_cd")
    for config in (EnrichConfig(), SHUFFLE):
        assert bag(lookup_institution(p, r, DAY, config), "src_txn_id", "ref_target_cd") == expected


def test_more_hot_ids_than_are_salted(spark):
    p = payments(spark, [{"src_txn_id": str(i), "transaction_id": f"T{i % 4}"} for i in range(8)])
    l = ledger(spark, [{"txn_id": f"L{i}", "source_transaction_id": f"T{i % 3}"} for i in range(9)])
    config = EnrichConfig(ledger_hot_key_rows=1, hot_key_sample=1.0, hot_key_buckets=3, max_hot_ids=1)
    rows = match_ledger(p, l, config).select("src_txn_id", "ledger_txn_id").collect()
    expected = [(str(i), f"L{j}") for i in range(8) for j in range(9) if i % 4 == j % 3] + [("3", None), ("7", None)]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


def test_broadcasts_are_bounded_by_rows_and_bytes(spark):
    df = spark.createDataFrame([("x" * 1000,)] * 10, "name string")
    assert fits_broadcast(df, EnrichConfig(max_broadcast_rows=10, max_broadcast_bytes=11_000))
    assert not fits_broadcast(df, EnrichConfig(max_broadcast_rows=9))
    assert not fits_broadcast(df, EnrichConfig(max_broadcast_bytes=9_000))
    assert not fits_broadcast(df, EnrichConfig(max_broadcast_rows=10), copies=2)


def test_large_reference_tables_are_not_gathered_per_code(spark):
    p = payments(spark, [{"src_txn_id": "S1", "instructing_agent_fi": "A", "instructed_agent_fi": "B"}])
    r = ref_codes(spark, [bank("A", "One"), bank("A", "Old", end="2024-02-01"), bank("B", "Two"), bank("B", "Past", end="2024-02-01")])
    found = lookup_institution(p, r, DAY, SHUFFLE)
    assert bag(found, "ref_target_json.full_name") == Counter([("One",), ("Two",), ("Past",)])
    assert "collect_list" not in found._jdf.queryExecution().toString()
    dated = p.withColumn("on", F.explode(F.array(F.lit("2024-01-15").cast("date"), F.lit(DAY).cast("date"))))
    found = lookup_institution(dated, r, None, SHUFFLE, days=["2024-01-15", DAY], day_column="on")
    assert bag(found.where("on = '2024-01-15'"), "ref_target_json.full_name") == Counter([("One",), ("Old",), ("Two",), ("Past",)])
    assert found.where(f"on = '{DAY}'").count() == 3

"""Physical plans: equi-joins only, no Python in the hot path, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from txnforge.config import EnrichConfig
from txnforge.operators.joins import LEDGER_IDENTITY, match_ledger
from txnforge.operators.reconcile import LEDGER_SUMMARY
from txnforge.plans import jobs
from txnforge.sources.scan import scan_table

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")
WHOLE_RECORD_JOBS = [
    "enrich_payments", "enrich_payments_by_role", "enrich_payments_extended", "conform_schema",
    "match_ledger", "lookup_institution", "lookup_party", "lookup_by_role",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("name", WHOLE_RECORD_JOBS)
def test_no_nested_loop_or_python(spark, folder, name):
    plan = plan_text(getattr(jobs, name)(spark, folder))
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plans {word}"


def test_ledger_match_is_a_sort_merge_join_on_the_key(spark, folder):
    plan = plan_text(jobs.match_ledger(spark, folder))
    assert "SortMergeJoin LeftOuter" in plan or "BroadcastHashJoin LeftOuter" in plan
    assert "PushedFilters: [IsNotNull(source_transaction_id)]" in plan


def test_reference_lookups_are_broadcast_hash_joins(spark, folder):
    plan = plan_text(jobs.enrich_payments(spark, folder))
    assert plan.count("BroadcastHashJoin LeftOuter") >= 2


def test_projection_reaches_the_scan(spark, folder):
    plan = plan_text(jobs.decode_direction(spark, folder))
    assert "ReadSchema: struct<cr_dr_ind:string,src_txn_id:string>" in plan


def test_enrichment_reads_only_needed_ledger_columns(spark, folder):
    plan = plan_text(jobs.enrich_payments(spark, folder))
    ledger_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "source_transaction_id" in line]
    assert ledger_scan and all(line.count(":") <= 6 for line in ledger_scan), ledger_scan


def ledger_columns_read(plan: str) -> list[set[str]]:
    """The columns of each scan that reads the ledger's ids."""
    scans = [line.split("struct<")[1].rstrip(">") for line in plan.splitlines() if line.startswith("ReadSchema: struct<") and "source_transaction_id" in line]
    return [{field.split(":")[0] for field in scan.split(",")} for scan in scans]


def test_reports_read_only_the_ledger_columns_that_they_return(spark, folder):
    read = ledger_columns_read(plan_text(jobs.ledger_without_payment(spark, folder)))
    assert read and all(columns <= set(LEDGER_SUMMARY) for columns in read), read


def test_match_on_hot_ids_reads_few_ledger_columns(spark, folder):
    hot = EnrichConfig(ledger_hot_key_rows=1, hot_key_sample=1.0, hot_key_buckets=2)
    payments, ledger = (scan_table(spark, folder, t) for t in ("payments", "ledger"))
    plan = plan_text(match_ledger(payments, ledger, hot).select("src_txn_id", "ledger_txn_id"))
    assert "_ledger_salt" in plan
    assert all(columns <= set(LEDGER_IDENTITY) for columns in ledger_columns_read(plan)), plan

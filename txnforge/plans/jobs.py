"""Ready-to-run jobs over a folder of feed tables.

Each job takes a Spark session and the folder holding ``payments.parquet``,
``ledger.parquet``, ``ref_codes.parquet``, ``party_products.parquet`` and
``account_open.parquet``, runs one step of the enrichment over the whole
tables with the example run's parameters (processing date 2024-06-30, home
institution CA000010, run time 2024-07-01 02:00:00) and returns the result
as a DataFrame. Jobs that write take their output folders from the session
(see ``txnforge.workspace``) and return what they wrote, read back.

The operators under ``txnforge.operators`` and ``txnforge.plans`` take any
dates, configuration and frames; these jobs only bind them to the folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnforge.config import DEFAULT_CONFIG, EXAMPLE_PROCESSING_DATE, EXAMPLE_RUN_TIME
from txnforge.operators import bank_periods, monitoring, pairing, reconcile, rules
from txnforge.operators.conform import audit_columns
from txnforge.operators.conform import conform_schema as conform_schema_op
from txnforge.operators.joins import match_ledger as match_ledger_op
from txnforge.operators.party import party_account_index as party_account_index_op
from txnforge.operators.party import lookup_party as lookup_party_op
from txnforge.operators.reference import bank_name_winners, effective_rows as effective_rows_op
from txnforge.operators.reference import lookup_by_role as lookup_by_role_op
from txnforge.operators.reference import lookup_institution as lookup_institution_op
from txnforge.operators.reference import source_system_flag
from txnforge.plans import daily, enrich
from txnforge.sources.scan import scan_table
from txnforge.streaming.enrich_stream import start_enrich_stream
from txnforge.streaming.match_stream import declare_complete, read_matches, start_match_stream
from txnforge.workspace import new_folder

D = EXAMPLE_PROCESSING_DATE
CONFIG = DEFAULT_CONFIG

# Columns each job returns.
RECORD_VIEW = (
    "txn_id source_transaction_id account_key account_number holding_branch_key opp_account_number "
    "opp_branch_key msg_type_code debtor_id cr_dr_code posting_date processing_date source_system_cd "
    "cust1_bank_name cust2_bank_name instrg_agent_clearing_system on_status_code acct_curr_cd "
    "orig_curr_cd orig_curr_amount cad_equivalent_amt cash_cad_equivalent_amt acct_to_cad_rate "
    "txn_to_acct_rate txn_to_cad_rate channel_cd cash_code orig_process_date x_tran_exchange_rate "
    "card_number user_id addi_field_10 ecif_compisite_key"
).split()
CONFORMED_VIEW = (
    "txn_id source_transaction_id account_key account_number holding_branch_key opp_account_number "
    "opp_branch_key msg_type_code debtor_id cr_dr_code execution_local_date_time posting_date "
    "processing_date source_system_cd cust1_bank_name cust2_bank_name instrg_agent_clearing_system "
    "txn_status_code acct_curr_amount orig_curr_amount cad_equivalent_amt orig_curr_cash_amount "
    "case_cad_equivalent_amt rules_cash_cad_equivalent_amt rules_cad_equivalent_amt acct_to_cad_rate "
    "txn_to_acct_rate txn_to_cad_rate fx_rate_exchange_rate addl_field_10 addl_field_7 addl_field_8 "
    "addl_field_9"
).split()
LEDGER_VIEW = (
    "txn_id account_number holding_branch_key account_key source_transaction_id "
    "execution_local_date_time posting_date cr_dr_code msg_type_code acct_curr_amount "
    "cad_equivalent_amt case_cad_equivalent_amt acct_to_cad_rate ecif_compisite_key "
    "opp_account_number opp_branch_key txn_status_code processing_date instrg_agent_clearing_system "
    "cust1_bank_name cust2_bank_name user_session_date_time debtor_id addl_field_10 "
    "fx_rate_exchange_rate addl_field_7 addl_field_8 addl_field_9"
).split()
MATCH_VIEW = (
    "src_txn_id transaction_id cr_dr_ind instructing_agent_fi instructed_agent_fi "
    "account_servicer_reference account_key acceptance_date_time amount msg_type_code debtor_id "
    "ledger_txn_id ledger_source_transaction_id ledger_account_key ledger_posting_date "
    "ledger_processing_date ledger_cr_dr_code ledger_msg_type_code ledger_cad_equivalent_amt "
    "ledger_ecif_compisite_key ledger_debtor_id"
).split()


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, "payments")


def _with(df: DataFrame, keep: list[str], *parts: rules.Rules) -> DataFrame:
    merged: rules.Rules = {}
    for part in parts:
        merged.update(part)
    return df.select(*[F.col(c) for c in keep], *rules.named(merged))


# Typed scans ---------------------------------------------------------------

def typed_scan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment table under its fixed 34-column schema."""
    return scan_table(spark, tables_dir, "payments")


def typed_scan_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger under its fixed 64-column schema (a 28-column view returned)."""
    return scan_table(spark, tables_dir, "ledger").select(*LEDGER_VIEW)


def typed_scan_ref_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reference codes under their fixed 9-column schema."""
    return scan_table(spark, tables_dir, "ref_codes")


def typed_scan_party_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The party-to-account links under their fixed 7-column schema."""
    return scan_table(spark, tables_dir, "party_products")


def typed_scan_account_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account register under its fixed 4-column schema."""
    return scan_table(spark, tables_dir, "account_open")


# Field rules over payments -------------------------------------------------

def resolve_txn_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment's chosen transaction id."""
    keep = ["src_txn_id", "cr_dr_ind", "instructing_agent_fi", "account_servicer_reference"]
    return _with(_payments(spark, tables_dir), keep, rules.resolve_txn_id(CONFIG))


def debtor_account_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch and account keys split from the debtor account."""
    return _with(_payments(spark, tables_dir), ["src_txn_id", "debtor_account"], rules.debtor_account_keys())


def creditor_account_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counterparty branch and account keys split from the creditor account."""
    return _with(
        _payments(spark, tables_dir), ["src_txn_id", "creditor_account"], rules.creditor_account_keys()
    )


def map_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nineteen payment fields under their record names."""
    return _with(_payments(spark, tables_dir), ["src_txn_id"], rules.map_fields(CONFIG))


def stamp_constants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed flags and codes of every record."""
    return _with(_payments(spark, tables_dir), ["src_txn_id"], rules.stamp_constants(CONFIG))


def derive_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currencies, amounts, cash amounts and rates of every record."""
    return _with(_payments(spark, tables_dir), ["src_txn_id"], rules.derive_amounts(CONFIG))


def stamp_processing_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's processing date on every record."""
    return _with(_payments(spark, tables_dir), ["src_txn_id"], rules.stamp_processing_date(D))


def posting_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment's posting date at five hours behind UTC."""
    return _with(
        _payments(spark, tables_dir), ["src_txn_id", "acceptance_date_time"], rules.posting_date(CONFIG)
    )


def decode_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment's one-letter direction code."""
    return _with(_payments(spark, tables_dir), ["src_txn_id", "cr_dr_ind"], rules.decode_direction(CONFIG))


def external_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags for credits instructed by another institution, under both credit codes."""
    keep = ["src_txn_id", "cr_dr_ind", "instructing_agent_fi"]
    return _with(_payments(spark, tables_dir), keep, rules.external_credit_flags(CONFIG))


def audit_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC date and time text of each payment and the run's update stamp."""
    return _payments(spark, tables_dir).select(
        "src_txn_id", "acceptance_date_time", *audit_columns(EXAMPLE_RUN_TIME)
    )


# Reference codes -------------------------------------------------------------

def effective_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reference row with its validity on the processing date."""
    return effective_rows_op(scan_table(spark, tables_dir, "ref_codes"), D)


def institution_names_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bank name in force on the processing date for every institution code."""
    return bank_name_winners(scan_table(spark, tables_dir, "ref_codes"), D, CONFIG)


def lookup_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-role bank names and the source-system code, one row per payment."""
    payments = _payments(spark, tables_dir).select("src_txn_id", "instructing_agent_fi", "instructed_agent_fi")
    return lookup_by_role_op(payments, scan_table(spark, tables_dir, "ref_codes"), D, CONFIG)


def lookup_institution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with every reference row reached through either agent."""
    return lookup_institution_op(_payments(spark, tables_dir), scan_table(spark, tables_dir, "ref_codes"), D, CONFIG)


def resolve_bank_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matched bank name, or UNKN, per reference match."""
    matches = lookup_institution(spark, tables_dir)
    return matches.select(
        "src_txn_id", "instructing_agent_fi", "instructed_agent_fi",
        F.col("ref_source_json.fl_num").alias("ref_fl_num"),
        *rules.named(rules.bank_names(F.col("ref_target_json.full_name"), CONFIG)),
    )


def resolve_source_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source-system code of each valid source-system match, else UNKN."""
    matches = lookup_institution_op(
        _payments(spark, tables_dir), scan_table(spark, tables_dir, "ref_codes"), D, CONFIG,
        derived=source_system_flag(CONFIG),
    )
    return matches.select(
        "src_txn_id", "instructed_agent_fi", "ref_typ", *rules.named(rules.source_system_of_flag(CONFIG))
    )


# Ledger match ----------------------------------------------------------------

def _matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_ledger_op(_payments(spark, tables_dir), scan_table(spark, tables_dir, "ledger"), CONFIG)


def match_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment with the ledger rows it matches, or NULL ledger columns."""
    return _matched(spark, tables_dir).select(*MATCH_VIEW)


def carry_ledger_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matched ledger row's attributes on each payment match."""
    return _with(_matched(spark, tables_dir), ["src_txn_id", "transaction_id"], rules.carried_ledger_fields(CONFIG))


def payment_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment's ledger match with its resolved id, account, branch, direction and posting date."""
    matched = _matched(spark, tables_dir)
    return matched.select(
        "src_txn_id", "transaction_id", "account_servicer_reference", "cr_dr_ind",
        F.col("ledger_txn_id"), F.col("ledger_source_transaction_id"),
        rules.resolve_txn_id(CONFIG)["txn_id"].alias("txn_id"),
        *rules.named(rules.debtor_account_keys()),
        *rules.named(rules.decode_direction(CONFIG)),
        *rules.named(rules.posting_date(CONFIG)),
    ).select(
        "src_txn_id", "transaction_id", "account_servicer_reference", "cr_dr_ind", "ledger_txn_id",
        "ledger_source_transaction_id", "txn_id", "account_number", "holding_branch_key", "cr_dr_code",
        "posting_date",
    )


# Customer keys ---------------------------------------------------------------

def party_account_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One customer key per account, branch and product."""
    return party_account_index_op(
        scan_table(spark, tables_dir, "party_products"), scan_table(spark, tables_dir, "account_open")
    )


def lookup_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment's customer key from its staged account, branch and product."""
    payments = _payments(spark, tables_dir).select(
        "src_txn_id", "account_number", "holding_branch_key", "product_type_code"
    )
    return lookup_party_op(
        payments, scan_table(spark, tables_dir, "party_products"),
        scan_table(spark, tables_dir, "account_open"), CONFIG,
    )


# Reconciliation reports -----------------------------------------------------

def _payments_and_ledger(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return _payments(spark, tables_dir), scan_table(spark, tables_dir, "ledger")


def match_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments that have no ledger row, and why."""
    return reconcile.match_exceptions(*_payments_and_ledger(spark, tables_dir), CONFIG)


def daily_match_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many payments match the ledger, and how, per posting date and direction."""
    return reconcile.daily_match_rates(*_payments_and_ledger(spark, tables_dir), CONFIG)


def ledger_without_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows that no payment matches."""
    return reconcile.ledger_without_payment(*_payments_and_ledger(spark, tables_dir), CONFIG)


def incomplete_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments whose record would lack a required field."""
    return reconcile.incomplete_records(_payments(spark, tables_dir), CONFIG)


def unknown_bank_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Institution codes that leave records without a bank name."""
    return reconcile.unknown_bank_codes(_payments(spark, tables_dir), scan_table(spark, tables_dir, "ref_codes"), D, CONFIG)


def customer_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per customer, posting date and direction."""
    return reconcile.customer_daily_activity(
        _payments(spark, tables_dir), scan_table(spark, tables_dir, "party_products"),
        scan_table(spark, tables_dir, "account_open"), CONFIG,
    )


def match_discrepancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched payments whose amount, currency or direction differs from the ledger's."""
    return pairing.match_discrepancies(*_payments_and_ledger(spark, tables_dir), CONFIG)


def reconcile_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments and ledger rows in pairs, and what is left on both sides."""
    return pairing.reconcile_ledger(*_payments_and_ledger(spark, tables_dir), CONFIG)


def suggest_ledger_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likeliest ledger row for payments that have none."""
    return pairing.suggest_ledger_matches(*_payments_and_ledger(spark, tables_dir), CONFIG)


def restated_bank_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments whose record names another bank than the one in force when they were posted."""
    return bank_periods.restated_bank_names(_payments(spark, tables_dir), scan_table(spark, tables_dir, "ref_codes"), D, CONFIG)


def bank_code_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which an institution code has no bank name or several."""
    return bank_periods.bank_code_gaps(_payments(spark, tables_dir), scan_table(spark, tables_dir, "ref_codes"), CONFIG)


# Monitoring ----------------------------------------------------------------

def _registers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return scan_table(spark, tables_dir, "party_products"), scan_table(spark, tables_dir, "account_open")


def linked_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers connected by shared accounts."""
    return monitoring.linked_customers(*_registers(spark, tables_dir))


def split_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who keep payments below the reporting limit but reach it within a day."""
    return monitoring.split_payments(_payments(spark, tables_dir), *_registers(spark, tables_dir), CONFIG)


def unusual_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a customer moves far more money than on any recent day."""
    return monitoring.unusual_activity(_payments(spark, tables_dir), *_registers(spark, tables_dir), CONFIG)


def round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments whose money returns to the paying account within a week."""
    return monitoring.round_trips(_payments(spark, tables_dir))


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Party names that differ by one slip of spelling."""
    return monitoring.name_variants(_payments(spark, tables_dir))


# Whole records -------------------------------------------------------------

def _inputs(spark: SparkSession, tables_dir: str):
    return daily.load_inputs(spark, tables_dir)


def enrich_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched transaction records of the processing date."""
    return enrich.enrich_payments(*_inputs(spark, tables_dir), D, CONFIG).select(*RECORD_VIEW)


def enrich_payments_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched records with per-role bank names that never add rows."""
    return enrich.enrich_payments_by_role(*_inputs(spark, tables_dir), D, CONFIG).select(*RECORD_VIEW)


def enrich_payments_extended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-role records with the customer key and the audit stamps."""
    records = enrich.enrich_payments_extended(
        *_inputs(spark, tables_dir),
        scan_table(spark, tables_dir, "party_products"),
        scan_table(spark, tables_dir, "account_open"),
        D, EXAMPLE_RUN_TIME, CONFIG,
    )
    return records.select(*RECORD_VIEW, "utc_txn_date", "utc_txn_time", "row_update_date")


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records bound to the 64-column transaction contract."""
    return conform_schema_op(enrich.enrich_payments(*_inputs(spark, tables_dir), D, CONFIG)).select(*CONFORMED_VIEW)


def write_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the date's records to a fresh partitioned folder and read it back."""
    output = new_folder(spark, "write_result")
    return daily.run_daily_load(spark, tables_dir, output, D, CONFIG).select(*CONFORMED_VIEW)


def backfill_processing_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a week of processing dates in one job and read the folder back."""
    output = new_folder(spark, "backfill")
    dates = daily.date_range(D - dt.timedelta(days=6), D)
    return daily.run_backfill(spark, tables_dir, output, dates, CONFIG).select(*CONFORMED_VIEW)


def enrich_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the folder's payment files through the enrichment and read the output back.

    The source is the glob ``payments*.parquet``; each call uses a fresh output
    and checkpoint folder and stops once the files present are processed.
    """
    ledger = scan_table(spark, tables_dir, "ledger")
    ref_codes = scan_table(spark, tables_dir, "ref_codes")
    output = new_folder(spark, "enrich_stream")
    query = start_enrich_stream(
        spark, f"{tables_dir.rstrip('/')}/payments*.parquet", ledger, ref_codes,
        output, output + "-checkpoint", D, CONFIG,
    )
    query.awaitTermination()
    return spark.read.parquet(output).select(*RECORD_VIEW)


def match_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match the folder's payment and ledger files as two streams, and read the output back.

    The first run reads all files present, and holds what may still find a
    partner. The second, from the same checkpoint, learns that the feeds have
    ended and writes the payments that were held.
    """
    folder = tables_dir.rstrip("/")
    output = new_folder(spark, "match_stream")
    for _ in range(2):
        start_match_stream(
            spark, f"{folder}/payments*.parquet", f"{folder}/ledger*.parquet", output, output + "-checkpoint",
            output + "-notices", within="30 days", delay="366 days", config=CONFIG,
        ).awaitTermination()
        declare_complete(spark, output + "-notices")
    return read_matches(spark, output)

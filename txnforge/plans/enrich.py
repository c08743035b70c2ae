"""The payment enrichment pipelines.

``enrich_payments`` is the daily job: staged payments are matched to the
ledger, every record field is derived, and bank names and the source system
are resolved from the reference codes. Its physical plan has one shuffle
(payments and ledger hashed on the match key); the reference lookups are
broadcast probes and every field rule is a projection in the same stages.

``enrich_payments_by_role`` resolves names per agent without adding rows, and
``enrich_payments_extended`` adds the customer key and audit stamps on top.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnforge.config import DEFAULT_CONFIG, EnrichConfig
from txnforge.functions.columns import as_day
from txnforge.operators import rules
from txnforge.operators.conform import audit_columns
from txnforge.operators.joins import match_ledger
from txnforge.operators.party import lookup_party
from txnforge.operators.reference import lookup_by_role, lookup_institution, source_system_flag
from txnforge.schemas import ENRICHED_COLUMNS

# Record columns taken from the staged payment as they are.
_PAYMENT_OWN = ("account_key", "msg_type_code", "debtor_id")


def record_columns(
    processing_date: Column,
    names: rules.Rules,
    source_system: rules.Rules,
    config: EnrichConfig = DEFAULT_CONFIG,
    overrides: rules.Rules | None = None,
) -> list[Column]:
    """The 71 enriched record columns over a ledger-matched payment frame.

    Contract columns no rule assigns keep the matched ledger row's value.
    ``names`` supplies the two bank-name columns and the clearing-system
    column, ``source_system`` the source-system code.
    """
    assigned: rules.Rules = {c: F.col(c) for c in _PAYMENT_OWN}
    for part in (
        rules.resolve_txn_id(config),
        rules.debtor_account_keys(),
        rules.creditor_account_keys(),
        rules.map_fields(config),
        rules.carried_ledger_fields(config),
        rules.stamp_constants(config),
        rules.derive_amounts(config),
        rules.stamp_processing_date(processing_date),
        names,
        source_system,
        rules.posting_date(config),
        rules.decode_direction(config),
        overrides or {},
    ):
        assigned.update(part)
    return [assigned.get(c, F.col(f"ledger_{c}")).alias(c) for c in ENRICHED_COLUMNS]


def enrich_payments(
    payments: DataFrame,
    ledger: DataFrame,
    ref_codes: DataFrame,
    processing_date: dt.date | str | None = None,
    config: EnrichConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Turn staged payments into transaction records, one per ledger and reference match.

    Rows are exactly those of ``lookup_institution`` over ``match_ledger``;
    repeated input rows stay repeated. Returns the 64 contract columns in
    contract order followed by the seven stray columns.
    """
    day = as_day(processing_date)
    matched = match_ledger(payments, ledger, config)
    with_refs = lookup_institution(matched, ref_codes, day, config, derived=source_system_flag(config))
    return with_refs.select(
        *record_columns(
            day,
            rules.bank_names(F.col("ref_target_json.full_name"), config),
            rules.source_system_of_flag(config),
            config,
        )
    )


def enrich_payments_for_dates(
    payments: DataFrame,
    ledger: DataFrame,
    ref_codes: DataFrame,
    processing_dates: Sequence[dt.date | str],
    config: EnrichConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """``enrich_payments`` for several processing dates in one plan.

    The ledger match does not depend on the date, so it runs once; each
    matched row is then repeated per date and probed against reference codes
    keyed by (date, code). Rows for a date equal that date's daily run.
    """
    days = sorted({str(d) for d in processing_dates})
    if not days:
        raise ValueError("no processing dates given")
    matched = match_ledger(payments, ledger, config)
    dated = matched.withColumn("_day", F.explode(F.array(*[as_day(d) for d in days])))
    with_refs = lookup_institution(
        dated, ref_codes, None, config, days=days, day_column="_day", derived=source_system_flag(config)
    )
    return with_refs.select(
        *record_columns(
            F.col("_day"),
            rules.bank_names(F.col("ref_target_json.full_name"), config),
            rules.source_system_of_flag(config),
            config,
        )
    )


def _by_role_columns(config: EnrichConfig) -> tuple[rules.Rules, rules.Rules]:
    names = {
        "cust1_bank_name": F.col("cust1_bank_name"),
        "cust2_bank_name": F.col("cust2_bank_name"),
        "instrg_agent_clearing_system": F.col("cust1_bank_name"),
    }
    return names, {"source_system_cd": F.col("source_system_cd")}


def enrich_payments_by_role(
    payments: DataFrame,
    ledger: DataFrame,
    ref_codes: DataFrame,
    processing_date: dt.date | str | None = None,
    config: EnrichConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Records with per-role bank names; reference codes never add rows.

    One record per ledger match. The instructing agent's bank goes to
    ``cust1_bank_name`` and the clearing-system column, the instructed
    agent's to ``cust2_bank_name``; the source system is the code in force.
    """
    day = as_day(processing_date)
    named = lookup_by_role(payments, ref_codes, day, config)
    matched = match_ledger(named, ledger, config)
    names, source_system = _by_role_columns(config)
    return matched.select(*record_columns(day, names, source_system, config))


def enrich_payments_extended(
    payments: DataFrame,
    ledger: DataFrame,
    ref_codes: DataFrame,
    party_products: DataFrame,
    account_open: DataFrame,
    processing_date: dt.date | str | None = None,
    run_time: dt.datetime | None = None,
    config: EnrichConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Per-role records plus the registers' customer key and the audit stamps.

    ``ecif_compisite_key`` becomes the customer key found for the payment's
    staged account, branch and product (NULL when not found), and
    ``utc_txn_date``, ``utc_txn_time`` and ``row_update_date`` follow.
    """
    day = as_day(processing_date)
    keyed = lookup_party(payments, party_products, account_open, config, output="_party_key")
    named = lookup_by_role(keyed, ref_codes, day, config)
    matched = match_ledger(named, ledger, config)
    names, source_system = _by_role_columns(config)
    record = record_columns(
        day, names, source_system, config, overrides={"ecif_compisite_key": F.col("_party_key")}
    )
    return matched.select(*record, *audit_columns(run_time))

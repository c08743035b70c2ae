"""Column rules that turn a staged payment into transaction-record fields.

Each rule returns an ordered ``{record column: expression}`` mapping over a
frame that has the payment columns (and, for ``carried_ledger_fields``, the
``ledger_``-prefixed columns of the matched ledger row). The rules are
narrow projections: applied together in one ``select`` they compile into a
single generated function per stage, with no shuffle and no Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnforge.config import DEFAULT_CONFIG, EnrichConfig
from txnforge.functions.columns import (
    account_segment,
    as_day,
    decode,
    external_credit,
    local_date,
)

Rules = dict[str, Column]


def named(rules: Rules) -> list[Column]:
    """The mapping as a list of aliased columns, ready for ``select``."""
    return [expr.alias(name) for name, expr in rules.items()]


def external_credit_flags(config: EnrichConfig = DEFAULT_CONFIG) -> Rules:
    """Flags for credits instructed outside the home institution, under both credit codes."""
    ind, agent = F.col("cr_dr_ind"), F.col("instructing_agent_fi")
    return {
        "external_credit_c": external_credit(ind, agent, config.match_credit_code, config.home_institution),
        "external_credit_crdt": external_credit(ind, agent, config.txn_id_credit_code, config.home_institution),
    }


def resolve_txn_id(config: EnrichConfig = DEFAULT_CONFIG) -> Rules:
    """The servicer reference for an external credit, else the staged source id.

    ``txn_id`` and ``source_transaction_id`` carry the same value.
    """
    external = external_credit(
        F.col("cr_dr_ind"), F.col("instructing_agent_fi"),
        config.txn_id_credit_code, config.home_institution,
    )
    value = F.when(external, F.col("account_servicer_reference")).otherwise(F.col("src_txn_id"))
    return {"txn_id": value, "source_transaction_id": value}


def debtor_account_keys() -> Rules:
    """Branch (segment 1) and account (segment 2) of the debtor account."""
    return {
        "holding_branch_key": account_segment(F.col("debtor_account"), 1),
        "account_number": account_segment(F.col("debtor_account"), 2),
    }


def creditor_account_keys() -> Rules:
    """Counterparty branch and account of the creditor account; never swapped by direction."""
    return {
        "opp_branch_key": account_segment(F.col("creditor_account"), 1),
        "opp_account_number": account_segment(F.col("creditor_account"), 2),
    }


def map_fields(config: EnrichConfig = DEFAULT_CONFIG) -> Rules:
    """Payment fields copied unchanged under their record names."""
    return {target: F.col(source) for target, source in config.field_map}


def carried_ledger_fields(config: EnrichConfig = DEFAULT_CONFIG, prefix: str = "ledger_") -> Rules:
    """Attributes of the matched ledger row; NULL when the payment is unmatched.

    ``rules_cad_equivalent_amt`` is the ledger's ``cad_equivalent_amt`` text.
    """
    return {target: F.col(prefix + source) for target, source in config.carried_ledger_fields}


def stamp_constants(config: EnrichConfig = DEFAULT_CONFIG) -> Rules:
    """The fixed flags and codes, plus an empty exchange rate."""
    out: Rules = {name: F.lit(value) for name, value in config.constants}
    out["x_tran_exchange_rate"] = F.lit(None).cast("string")
    return out


def derive_amounts(config: EnrichConfig = DEFAULT_CONFIG) -> Rules:
    """Currencies, amounts, zero cash amounts and unit rates; no conversion."""
    zero = F.lit(0.0).cast("double")
    one = F.lit(1).cast("int")
    return {
        "acct_curr_cd": F.col("currency"),
        "orig_curr_cd": F.col("currency"),
        "orig_curr_amount": F.col("amount"),
        "cad_equivalent_amt": F.col("amount"),
        "orig_curr_cash_amount": zero,
        "cash_cad_equivalent_amt": zero,
        "rules_cash_cad_equivalent_amt": zero,
        "acct_to_cad_rate": one,
        "txn_to_acct_rate": one,
        "txn_to_cad_rate": one,
        "txn_curr_rate_ind": F.lit(config.txn_curr_rate_ind),
    }


def stamp_processing_date(processing_date: dt.date | str | Column | None = None) -> Rules:
    """The run's processing date; the run's start date when none is given."""
    return {"processing_date": as_day(processing_date)}


def bank_names(name: Column, config: EnrichConfig = DEFAULT_CONFIG) -> Rules:
    """The matched bank name, or the unknown marker, in the three bank-name columns."""
    value = F.coalesce(name, F.lit(config.unknown))
    return {
        "cust1_bank_name": value,
        "cust2_bank_name": value,
        "instrg_agent_clearing_system": value,
    }


def source_system_of_flag(config: EnrichConfig = DEFAULT_CONFIG, prefix: str = "ref_") -> Rules:
    """``target_cd`` of a matched, valid source-system row; else the unknown marker.

    ``ref_is_source_system`` is computed once per reference row. It is NULL on
    rows without a match, which then get the unknown marker. A NULL
    ``target_cd`` on a source-system row stays NULL.
    """
    value = F.when(F.col("ref_is_source_system"), F.col(prefix + "target_cd")).otherwise(F.lit(config.unknown))
    return {"source_system_cd": value}


def posting_date(config: EnrichConfig = DEFAULT_CONFIG) -> Rules:
    """Calendar date of the acceptance time in the posting zone."""
    return {"posting_date": local_date(F.col("acceptance_date_time"), config.posting_zone)}


def decode_direction(config: EnrichConfig = DEFAULT_CONFIG) -> Rules:
    """One-letter direction for the exact long indicator codes; else NULL."""
    return {"cr_dr_code": decode(F.col("cr_dr_ind"), config.direction_codes)}

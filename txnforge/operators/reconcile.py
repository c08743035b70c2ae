"""Reports that reconcile the payment feed with the ledger, the reference codes and the registers.

They only ask whether a row has a partner, so the other side is first reduced
to its distinct keys. No report repeats a row, whatever the other side repeats.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnforge.config import DEFAULT_CONFIG, EnrichConfig
from txnforge.operators import rules
from txnforge.operators.joins import ledger_match_key, lookup_join
from txnforge.operators.party import lookup_party
from txnforge.operators.reference import bank_guard

# Record fields without which a payment can't be reported.
REQUIRED_FIELDS = ("txn_id", "account_number", "holding_branch_key", "cr_dr_code", "posting_date")


def _with_found_id(payments: DataFrame, ledger: DataFrame, config: EnrichConfig) -> DataFrame:
    """Every payment once, with ``_found_id``: the ledger id it matches, else NULL."""
    ids = ledger.select(F.col("source_transaction_id").alias("_found_id")).dropna().distinct()
    keyed = payments.withColumn("_match_key", ledger_match_key(payments, config))
    return lookup_join(keyed, ids, ["_match_key"], ["_found_id"], config, broadcast=False)


def unmatched_payments(payments: DataFrame, ledger: DataFrame, config: EnrichConfig = DEFAULT_CONFIG) -> DataFrame:
    """Payments without a ledger row."""
    return _with_found_id(payments, ledger, config).where(F.col("_found_id").isNull()).select(*[f"`{c}`" for c in payments.columns])


def match_exceptions(payments: DataFrame, ledger: DataFrame, config: EnrichConfig = DEFAULT_CONFIG) -> DataFrame:
    """Payments without a ledger row, each with its ``reason``.

    ``unknown_id``: it has an id that the ledger lacks. ``unknown_reference``:
    it may match by servicer reference, and the ledger lacks that. ``no_id``:
    it has nothing to match by.
    """
    by_reference = rules.external_credit_flags(config)["external_credit_c"]
    reason = F.when(F.col("transaction_id").isNotNull(), "unknown_id").when(by_reference, "unknown_reference").otherwise("no_id")
    return unmatched_payments(payments, ledger, config).select(
        "src_txn_id", "transaction_id", "account_servicer_reference", "cr_dr_ind", "instructing_agent_fi",
        *rules.named(rules.posting_date(config)), "amount", reason.alias("reason"),
    )


def daily_match_rates(payments: DataFrame, ledger: DataFrame, config: EnrichConfig = DEFAULT_CONFIG) -> DataFrame:
    """Count and amount of payments matched by id, by servicer reference and not at all, per posting date and direction."""
    found, has_id = F.col("_found_id").isNotNull(), F.col("transaction_id").isNotNull()
    kinds = {"id": found & has_id, "reference": found & ~has_id, "unmatched": ~found}
    totals = []
    for kind, holds in kinds.items():
        totals.append(F.count_if(holds).alias(f"{kind}_count"))
        totals.append(F.coalesce(F.sum(F.when(holds, F.col("amount"))), F.lit(0.0)).alias(f"{kind}_amount"))
    day, direction = rules.posting_date(config), rules.decode_direction(config)
    return _with_found_id(payments, ledger, config).groupBy(*rules.named(day | direction)).agg(*totals)


LEDGER_SUMMARY = ("txn_id", "source_transaction_id", "account_key", "cr_dr_code", "posting_date", "processing_date",
                  "orig_curr_cd", "orig_curr_amount")


def ledger_without_payment(
    payments: DataFrame, ledger: DataFrame, config: EnrichConfig = DEFAULT_CONFIG, columns: Sequence[str] = LEDGER_SUMMARY
) -> DataFrame:
    """Ledger rows that no payment matches, with the given ``columns``."""
    keys = payments.select(ledger_match_key(payments, config).alias("_paid_id")).dropna().distinct()
    joined = lookup_join(ledger, keys, ["source_transaction_id"], ["_paid_id"], config, broadcast=False)
    return joined.where(F.col("_paid_id").isNull()).select(*columns)


def incomplete_records(payments: DataFrame, config: EnrichConfig = DEFAULT_CONFIG) -> DataFrame:
    """Payments whose record would lack a required field, with the names of those fields. Empty text counts as lacking."""
    fields = (rules.resolve_txn_id(config) | rules.debtor_account_keys() | rules.decode_direction(config)
              | rules.posting_date(config))
    lacking = [F.when(F.coalesce(fields[f].cast("string"), F.lit("")) == "", F.lit(f)) for f in REQUIRED_FIELDS]
    return payments.select(
        "src_txn_id", "debtor_account", "cr_dr_ind", "acceptance_date_time",
        F.array_compact(F.array(*lacking)).alias("missing_fields"),
    ).where(F.size("missing_fields") > 0)


def unknown_bank_codes(
    payments: DataFrame, ref: DataFrame, processing_date: dt.date | str, config: EnrichConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Institution codes that leave records without a bank name on the date, and how many payments each affects.

    A code counts when none of a payment's agents has a reference row, or when
    a reference row that the payment reaches has no name. Payments are counted
    per pair of agents first, so the lookups don't grow with their number.
    """
    nameless, guard = F.col("target_json.full_name").isNull(), bank_guard(config, processing_date)
    codes = ref.where(F.col("source_json.fl_num").isNotNull()).groupBy(F.col("source_json.fl_num").alias("code")).agg(
        F.bool_or(guard).alias("guarded"), F.bool_or(guard & nameless).alias("guarded_nameless"),
        F.bool_or(nameless).alias("nameless"),
    )
    one, two = F.col("instructing_agent_fi"), F.col("instructed_agent_fi")
    pairs = payments.groupBy(one, two).agg(F.count("*").alias("n"))
    a = codes.select(F.col("code").alias("_a"), "guarded", "guarded_nameless")
    b = codes.select(F.col("code").alias("_b"), "nameless")
    joined = lookup_join(pairs, a, ["instructing_agent_fi"], ["_a"], config, broadcast=False)
    joined = lookup_join(joined, b, ["instructed_agent_fi"], ["_b"], config, broadcast=False)
    unmatched = ~F.coalesce(F.col("guarded"), F.lit(False)) & F.col("_b").isNull()
    affected = F.array(F.when(unmatched | F.col("guarded_nameless"), one), F.when(unmatched | F.col("nameless"), two))
    each = joined.select(F.explode(F.array_distinct(F.array_compact(affected))).alias("institution_code"), "n")
    return each.groupBy("institution_code").agg(F.sum("n").alias("payment_count"))


def customer_daily_activity(
    payments: DataFrame, party_products: DataFrame, account_open: DataFrame, config: EnrichConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Number and total of payments per customer, posting date and direction; payments of unknown customers included."""
    keyed = lookup_party(payments, party_products, account_open, config)
    return keyed.groupBy(
        "ecif_composite_key", *rules.named(rules.posting_date(config) | rules.decode_direction(config))
    ).agg(F.count("*").alias("payment_count"), F.sum("amount").alias("total_amount"))

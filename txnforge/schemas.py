"""Fixed schemas of the five feed tables and of the transaction record.

Names are lower case and keep the feed's own misspellings
(``ecif_compisite_key``, ``effectibve_to``). Timestamps are
``TIMESTAMP_NTZ`` holding UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()


def _strings(names: str) -> list[T.StructField]:
    return [T.StructField(n, S, True) for n in names.split()]


# Staged payment report: the driving table.
PAYMENTS = T.StructType(
    _strings(
        "cr_dr_ind account_servicer_reference src_txn_id debtor_account party_key "
        "account_number holding_branch_key product_type_code relation_type_cd account_key"
    )
    + [T.StructField("acceptance_date_time", TS, True)]
    + _strings("msg_type_code currency")
    + [T.StructField("amount", T.DoubleType(), True)]
    + _strings(
        "creditor_account payment_status interac_ref_num creditor_name creditor_mobile_no "
        "debtor_email creditor_email_phone instructed_agent_fi instructing_agent_fi "
        "transaction_type transaction_type_desc debtor_name debtor_legal_name "
        "creditor_legal_name creditor_memo creditor_ip_address creditor_id debtor_id "
        "fraud_check_action transaction_id"
    )
)

# Transaction ledger; also the 64-column contract every output record meets.
LEDGER = T.StructType(
    _strings(
        "txn_id card_number account_number holding_branch_key account_key source_system_cd "
        "channel_cd source_transaction_id"
    )
    + [T.StructField("execution_local_date_time", TS, True), T.StructField("posting_date", TS, True)]
    + _strings(
        "cr_dr_code cash_code msg_type_code acct_curr_cd acct_curr_amount orig_curr_cd "
        "orig_curr_amount cad_equivalent_amt orig_curr_cash_amount case_cad_equivalent_amt "
        "acct_to_cad_rate txn_to_acct_rate txn_to_cad_rate txn_curr_rate_ind ecif_compisite_key "
        "ip_address orph_ind orig_process_date loaded_to_cerebro loaded_to_hunter "
        "opp_account_number opp_branch_key rules_cash_cad_equivalent_amt operation_type "
        "txn_status_code txn_response_cd rules_cad_equivalent_amt emit_transfer_cd "
        "emit_recipient_name recipient_sms sender_email"
    )
    + [T.StructField("processing_date", T.DateType(), True)]
    + _strings(
        "recipient_email instr_agent_id instrg_agent_clearing_system txn_status txn_type "
        "sndr_agt_name cust1_org_legal_name cust2_org_legal_name cust1_bank_name cust2_bank_name "
        "currency_conversion_rate user_id user_device_type user_session_date_time "
        "transaction_memo_line_1 client_ip_addr debtor_id addl_field_10 fx_rate_exchange_rate "
        "addl_field_7 addl_field_8 addl_field_9"
    )
)

TRANSACTION_RECORD = LEDGER

# Effective-dated reference codes.
REF_CODES = T.StructType(
    _strings("typ source_id source_cd target_cd effective_from effectibve_to")
    + [
        T.StructField("source_json", T.StructType([T.StructField("fl_num", S, True)]), True),
        T.StructField("target_json", T.StructType([T.StructField("full_name", S, True)]), True),
    ]
    + _strings("effective_to")
)

# Party-to-account links.
PARTY_PRODUCTS = T.StructType(
    _strings(
        "party_key account_number holding_branch_key product_type_code relation_type_cd "
        "amount_key ecif_composite_key"
    )
)

# Account register.
ACCOUNT_OPEN = T.StructType(
    _strings("ecif_composite_key curr_plc_acc_num holding_branch_key_source product_type_code")
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "payments": PAYMENTS,
    "ledger": LEDGER,
    "ref_codes": REF_CODES,
    "party_products": PARTY_PRODUCTS,
    "account_open": ACCOUNT_OPEN,
}

# The seven columns the enrichment writes under names outside the contract,
# each with the contract column conform_schema folds it onto.
STRAY_COLUMNS: tuple[tuple[str, str], ...] = (
    ("on_status_code", "txn_status_code"),
    ("addi_field_10", "addl_field_10"),
    ("x_tran_exchange_rate", "fx_rate_exchange_rate"),
    ("addi_field_7", "addl_field_7"),
    ("addi_field_8", "addl_field_8"),
    ("addi_field_9", "addl_field_9"),
    ("cash_cad_equivalent_amt", "case_cad_equivalent_amt"),
)

ENRICHED_COLUMNS: tuple[str, ...] = tuple(TRANSACTION_RECORD.fieldNames()) + tuple(
    name for name, _ in STRAY_COLUMNS
)

# Audit columns the extended record appends.
AUDIT_COLUMNS: tuple[str, ...] = ("utc_txn_date", "utc_txn_time", "row_update_date")

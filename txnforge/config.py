"""Business rules of the payment enrichment, held as data.

Every code, constant and field mapping the job applies lives in one frozen
``EnrichConfig``. The defaults are the feed's production values; callers
override single fields with ``dataclasses.replace``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Processing date and run time of the example run that the bundled job
# entry points use when no date is passed. Production schedulers pass the
# business date of the load instead.
EXAMPLE_PROCESSING_DATE = dt.date(2024, 6, 30)
EXAMPLE_RUN_TIME = dt.datetime(2024, 7, 1, 2, 0, 0)

# Staged payment field -> transaction record field, copied unchanged.
# Seven targets are not contract names; conform_schema folds them later.
PAYMENT_FIELD_MAP: tuple[tuple[str, str], ...] = (
    ("on_status_code", "payment_status"),
    ("emit_transfer_cd", "interac_ref_num"),
    ("emit_recipient_name", "creditor_name"),
    ("recipient_sms", "creditor_mobile_no"),
    ("sender_email", "debtor_email"),
    ("recipient_email", "creditor_email_phone"),
    ("instr_agent_id", "instructed_agent_fi"),
    ("instrg_agent_clearing_system", "instructing_agent_fi"),
    ("txn_status", "transaction_type"),
    ("txn_type", "transaction_type_desc"),
    ("sndr_agt_name", "debtor_name"),
    ("cust1_org_legal_name", "debtor_legal_name"),
    ("cust2_org_legal_name", "creditor_legal_name"),
    ("transaction_memo_line_1", "creditor_memo"),
    ("client_ip_addr", "creditor_ip_address"),
    ("addi_field_10", "creditor_id"),
    ("addi_field_7", "debtor_account"),
    ("addi_field_8", "creditor_account"),
    ("addi_field_9", "fraud_check_action"),
)

# Fixed text flags every record carries: name -> value.
RECORD_CONSTANTS: tuple[tuple[str, str], ...] = (
    ("orig_process_date", "YYYY-MM-DD"),
    ("loaded_to_cerebro", "N"),
    ("loaded_to_hunter", "Y"),
    ("channel_cd", "04"),
    ("cash_code", "N"),
)

# Staged credit/debit indicator -> one-letter record direction.
DIRECTION_CODES: tuple[tuple[str, str], ...] = (("CRDT", "C"), ("DBIT", "D"))

# Ledger columns carried onto the record for the matched ledger row:
# record name -> ledger name.
CARRIED_LEDGER_FIELDS: tuple[tuple[str, str], ...] = (
    ("card_number", "card_number"),
    ("operation_type", "operation_type"),
    ("user_id", "user_id"),
    ("currency_conversion_rate", "currency_conversion_rate"),
    ("user_device_type", "user_device_type"),
    ("user_session_date_time", "user_session_date_time"),
    ("execution_local_date_time", "execution_local_date_time"),
    ("rules_cad_equivalent_amt", "cad_equivalent_amt"),
)


@dataclass(frozen=True)
class EnrichConfig:
    """Codes and constants of the enrichment rules.

    ``match_credit_code`` and ``txn_id_credit_code`` differ on purpose: the
    ledger match tests the short credit spelling and the id rule the long one.
    """

    home_institution: str = "CA000010"
    match_credit_code: str = "C"
    txn_id_credit_code: str = "CRDT"
    bank_typ: str = "financial_institution_number"
    bank_source_id: str = "CERTAPAY"
    source_system_typ: str = "source_system"
    source_system_source_id: str = "RDM_DFLT"
    source_system_source_cd: str = "CERTAPAY"
    unknown: str = "UNKN"
    # Posting dates are calendar dates at this fixed offset from UTC, or in
    # this named zone when a region id is given.
    posting_zone: str = "-05:00"
    txn_curr_rate_ind: str = "TXN"
    field_map: tuple[tuple[str, str], ...] = PAYMENT_FIELD_MAP
    constants: tuple[tuple[str, str], ...] = RECORD_CONSTANTS
    direction_codes: tuple[tuple[str, str], ...] = DIRECTION_CODES
    carried_ledger_fields: tuple[tuple[str, str], ...] = CARRIED_LEDGER_FIELDS
    # Reference lookups built from at most this many rows and bytes are
    # broadcast; larger ones are joined by shuffle, with missing keys spread
    # over all partitions.
    max_broadcast_rows: int = 100_000
    max_broadcast_bytes: int = 64 << 20
    # A ledger id held by at least this many ledger rows is matched by a
    # salted join over ``hot_key_buckets`` buckets instead of one task. Hot
    # ids are found in a ``hot_key_sample`` fraction of the ledger ids.
    ledger_hot_key_rows: int = 1_000_000
    hot_key_sample: float = 0.001
    hot_key_buckets: int = 256
    # At most this many ids are salted, those with the most rows first; they
    # become constants of the query plan.
    max_hot_ids: int = 10_000


DEFAULT_CONFIG = EnrichConfig()

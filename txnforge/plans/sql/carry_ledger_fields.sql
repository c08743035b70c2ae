-- The matched ledger row's attributes; rules_cad_equivalent_amt is the ledger's cad_equivalent_amt.
SELECT p.src_txn_id, p.transaction_id, l.card_number, l.operation_type, l.user_id, l.currency_conversion_rate,
       l.user_device_type, l.user_session_date_time, l.execution_local_date_time,
       l.cad_equivalent_amt AS rules_cad_equivalent_amt
FROM payments p
LEFT JOIN ledger l ON CASE WHEN p.transaction_id IS NOT NULL THEN p.transaction_id = l.source_transaction_id
                           ELSE p.cr_dr_ind = 'C' AND p.instructing_agent_fi <> 'CA000010'
                                AND p.account_servicer_reference = l.source_transaction_id END

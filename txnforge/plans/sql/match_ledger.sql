-- Payments left-joined to the ledger on the id, or on the servicer reference for external C credits without an id.
SELECT p.src_txn_id, p.transaction_id, p.cr_dr_ind, p.instructing_agent_fi, p.instructed_agent_fi,
       p.account_servicer_reference, p.account_key, p.acceptance_date_time, p.amount, p.msg_type_code, p.debtor_id,
       l.txn_id AS ledger_txn_id, l.source_transaction_id AS ledger_source_transaction_id,
       l.account_key AS ledger_account_key, l.posting_date AS ledger_posting_date,
       l.processing_date AS ledger_processing_date, l.cr_dr_code AS ledger_cr_dr_code,
       l.msg_type_code AS ledger_msg_type_code, l.cad_equivalent_amt AS ledger_cad_equivalent_amt,
       l.ecif_compisite_key AS ledger_ecif_compisite_key, l.debtor_id AS ledger_debtor_id
FROM payments p
LEFT JOIN ledger l ON CASE WHEN p.transaction_id IS NOT NULL THEN p.transaction_id = l.source_transaction_id
                           ELSE p.cr_dr_ind = 'C' AND p.instructing_agent_fi <> 'CA000010'
                                AND p.account_servicer_reference = l.source_transaction_id END

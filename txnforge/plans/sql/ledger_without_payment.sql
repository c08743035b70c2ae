-- Ledger rows that no payment matches.
SELECT l.txn_id, l.source_transaction_id, l.account_key, l.cr_dr_code, l.posting_date, l.processing_date,
       l.orig_curr_cd, l.orig_curr_amount
FROM ledger l
ANTI JOIN payments p ON CASE WHEN p.transaction_id IS NOT NULL THEN p.transaction_id = l.source_transaction_id
                       ELSE p.cr_dr_ind = 'C' AND p.instructing_agent_fi <> 'CA000010'
                            AND p.account_servicer_reference = l.source_transaction_id END

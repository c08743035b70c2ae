-- Payments without any ledger match, and why.
SELECT p.src_txn_id, p.transaction_id, p.account_servicer_reference, p.cr_dr_ind, p.instructing_agent_fi,
       CAST(p.acceptance_date_time - INTERVAL 5 HOUR AS DATE) AS posting_date, p.amount,
       CASE WHEN p.transaction_id IS NOT NULL THEN 'unknown_id'
            WHEN p.cr_dr_ind = 'C' AND p.instructing_agent_fi <> 'CA000010' THEN 'unknown_reference'
            ELSE 'no_id' END AS reason
FROM payments p
ANTI JOIN ledger l ON CASE WHEN p.transaction_id IS NOT NULL THEN p.transaction_id = l.source_transaction_id
                       ELSE p.cr_dr_ind = 'C' AND p.instructing_agent_fi <> 'CA000010'
                            AND p.account_servicer_reference = l.source_transaction_id END

-- Payments left-joined to the ledger rows they match whose time is at most 30 days from theirs.
SELECT p.src_txn_id, p.transaction_id, p.acceptance_date_time, p.amount,
       l.txn_id AS ledger_txn_id, l.execution_local_date_time AS ledger_execution_local_date_time
FROM payments p
LEFT JOIN ledger l ON CASE WHEN p.transaction_id IS NOT NULL THEN p.transaction_id = l.source_transaction_id
                           ELSE p.cr_dr_ind = 'C' AND p.instructing_agent_fi <> 'CA000010'
                                AND p.account_servicer_reference = l.source_transaction_id END
                  AND l.execution_local_date_time BETWEEN p.acceptance_date_time - INTERVAL 30 DAY
                                                      AND p.acceptance_date_time + INTERVAL 30 DAY

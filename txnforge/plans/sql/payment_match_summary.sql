-- Each ledger match with the resolved id, debtor keys, direction and posting date.
SELECT p.src_txn_id, p.transaction_id, p.account_servicer_reference, p.cr_dr_ind,
       l.txn_id AS ledger_txn_id, l.source_transaction_id AS ledger_source_transaction_id,
       CASE WHEN p.cr_dr_ind = 'CRDT' AND p.instructing_agent_fi IS NOT NULL AND p.instructing_agent_fi <> 'CA000010'
            THEN p.account_servicer_reference ELSE p.src_txn_id END AS txn_id,
       regexp_replace(string_split(p.debtor_account, '-')[3], '^0+', '') AS account_number,
       regexp_replace(string_split(p.debtor_account, '-')[2], '^0+', '') AS holding_branch_key,
       CASE WHEN p.cr_dr_ind = 'CRDT' THEN 'C' WHEN p.cr_dr_ind = 'DBIT' THEN 'D' END AS cr_dr_code,
       CAST(p.acceptance_date_time - INTERVAL 5 HOUR AS DATE) AS posting_date
FROM payments p
LEFT JOIN ledger l ON CASE WHEN p.transaction_id IS NOT NULL THEN p.transaction_id = l.source_transaction_id
                           ELSE p.cr_dr_ind = 'C' AND p.instructing_agent_fi <> 'CA000010'
                                AND p.account_servicer_reference = l.source_transaction_id END

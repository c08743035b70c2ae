-- Servicer reference for CRDT credits instructed by another institution, else the staged source id.
SELECT src_txn_id, cr_dr_ind, instructing_agent_fi, account_servicer_reference,
       CASE WHEN cr_dr_ind = 'CRDT' AND instructing_agent_fi IS NOT NULL AND instructing_agent_fi <> 'CA000010'
            THEN account_servicer_reference ELSE src_txn_id END AS txn_id,
       CASE WHEN cr_dr_ind = 'CRDT' AND instructing_agent_fi IS NOT NULL AND instructing_agent_fi <> 'CA000010'
            THEN account_servicer_reference ELSE src_txn_id END AS source_transaction_id
FROM payments

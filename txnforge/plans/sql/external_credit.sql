-- Credits instructed by another institution, under the short and the long credit code.
SELECT src_txn_id, cr_dr_ind, instructing_agent_fi,
       COALESCE(cr_dr_ind = 'C' AND instructing_agent_fi IS NOT NULL AND instructing_agent_fi <> 'CA000010', false)
           AS external_credit_c,
       COALESCE(cr_dr_ind = 'CRDT' AND instructing_agent_fi IS NOT NULL AND instructing_agent_fi <> 'CA000010', false)
           AS external_credit_crdt
FROM payments

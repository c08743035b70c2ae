-- CRDT -> C, DBIT -> D, anything else NULL.
SELECT src_txn_id, cr_dr_ind,
       CASE WHEN cr_dr_ind = 'CRDT' THEN 'C' WHEN cr_dr_ind = 'DBIT' THEN 'D' END AS cr_dr_code
FROM payments

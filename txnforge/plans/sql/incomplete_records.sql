-- Payments whose record would lack a required field, with the names of those fields.
WITH fields AS (
    SELECT *, CASE WHEN cr_dr_ind = 'CRDT' AND instructing_agent_fi IS NOT NULL AND instructing_agent_fi <> 'CA000010'
                   THEN account_servicer_reference ELSE src_txn_id END AS id,
           regexp_replace(string_split(debtor_account, '-')[3], '^0+', '') AS account,
           regexp_replace(string_split(debtor_account, '-')[2], '^0+', '') AS branch
    FROM payments
), listed AS (
    SELECT src_txn_id, debtor_account, cr_dr_ind, acceptance_date_time, list_filter([
        CASE WHEN COALESCE(id, '') = '' THEN 'txn_id' END,
        CASE WHEN COALESCE(account, '') = '' THEN 'account_number' END,
        CASE WHEN COALESCE(branch, '') = '' THEN 'holding_branch_key' END,
        CASE WHEN cr_dr_ind IN ('CRDT', 'DBIT') THEN NULL ELSE 'cr_dr_code' END,
        CASE WHEN acceptance_date_time IS NULL THEN 'posting_date' END], lambda f: f IS NOT NULL) AS missing_fields
    FROM fields
)
SELECT * FROM listed WHERE len(missing_fields) > 0

-- Segments 1 and 2 of the creditor account, leading zeros removed.
SELECT src_txn_id, creditor_account,
       regexp_replace(string_split(creditor_account, '-')[2], '^0+', '') AS opp_branch_key,
       regexp_replace(string_split(creditor_account, '-')[3], '^0+', '') AS opp_account_number
FROM payments

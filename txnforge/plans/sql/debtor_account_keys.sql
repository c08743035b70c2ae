-- Segments 1 and 2 of the debtor account, leading zeros removed.
SELECT src_txn_id, debtor_account,
       regexp_replace(string_split(debtor_account, '-')[2], '^0+', '') AS holding_branch_key,
       regexp_replace(string_split(debtor_account, '-')[3], '^0+', '') AS account_number
FROM payments

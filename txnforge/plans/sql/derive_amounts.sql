-- Currencies and amounts copied, cash amounts zero, rates one.
SELECT src_txn_id, currency AS acct_curr_cd, currency AS orig_curr_cd, amount AS orig_curr_amount,
       amount AS cad_equivalent_amt, 0.0::DOUBLE AS orig_curr_cash_amount, 0.0::DOUBLE AS cash_cad_equivalent_amt,
       0.0::DOUBLE AS rules_cash_cad_equivalent_amt, 1::INTEGER AS acct_to_cad_rate, 1::INTEGER AS txn_to_acct_rate,
       1::INTEGER AS txn_to_cad_rate, 'TXN' AS txn_curr_rate_ind
FROM payments

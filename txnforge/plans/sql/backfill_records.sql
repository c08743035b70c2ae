-- Conformed records for each processing date 2024-06-24 .. 2024-06-30, as one daily run per date.
WITH days AS (
    SELECT CAST(unnest(range(DATE '2024-06-24', DATE '2024-07-01', INTERVAL 1 DAY)) AS DATE) AS day
), j1 AS (
    SELECT p.*, l.execution_local_date_time AS l_execution_local_date_time, l.acct_curr_amount AS l_acct_curr_amount,
           l.cad_equivalent_amt AS l_cad_equivalent_amt
    FROM payments p
    LEFT JOIN ledger l ON CASE WHEN p.transaction_id IS NOT NULL THEN p.transaction_id = l.source_transaction_id
                               ELSE p.cr_dr_ind = 'C' AND p.instructing_agent_fi <> 'CA000010'
                                    AND p.account_servicer_reference = l.source_transaction_id END
), j2 AS (
    SELECT j1.*, days.day, r.typ AS r_typ, r.source_id AS r_source_id, r.source_cd AS r_source_cd, r.target_cd AS r_target_cd,
           r.target_json.full_name AS r_full_name,
           COALESCE(days.day BETWEEN
                    try_cast(regexp_extract(r.effective_from, '^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$', 1) AS DATE)
                AND try_cast(regexp_extract(r.effective_to, '^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$', 1) AS DATE), false)
               AS r_eff
    FROM j1 JOIN days ON true
    LEFT JOIN ref_codes r ON
        (r.source_id = 'CERTAPAY' AND r.typ = 'financial_institution_number'
         AND COALESCE(days.day BETWEEN
                      try_cast(regexp_extract(r.effective_from, '^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$', 1) AS DATE)
                  AND try_cast(regexp_extract(r.effective_to, '^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$', 1) AS DATE), false)
         AND j1.instructing_agent_fi = r.source_json.fl_num)
        OR j1.instructed_agent_fi = r.source_json.fl_num
)
SELECT CASE WHEN cr_dr_ind = 'CRDT' AND instructing_agent_fi IS NOT NULL AND instructing_agent_fi <> 'CA000010'
            THEN account_servicer_reference ELSE src_txn_id END AS txn_id,
       CASE WHEN cr_dr_ind = 'CRDT' AND instructing_agent_fi IS NOT NULL AND instructing_agent_fi <> 'CA000010'
            THEN account_servicer_reference ELSE src_txn_id END AS source_transaction_id,
       account_key,
       regexp_replace(string_split(debtor_account, '-')[3], '^0+', '') AS account_number,
       regexp_replace(string_split(debtor_account, '-')[2], '^0+', '') AS holding_branch_key,
       regexp_replace(string_split(creditor_account, '-')[3], '^0+', '') AS opp_account_number,
       regexp_replace(string_split(creditor_account, '-')[2], '^0+', '') AS opp_branch_key,
       msg_type_code, debtor_id,
       CASE WHEN cr_dr_ind = 'CRDT' THEN 'C' WHEN cr_dr_ind = 'DBIT' THEN 'D' END AS cr_dr_code,
       l_execution_local_date_time AS execution_local_date_time,
       CAST(CAST(acceptance_date_time - INTERVAL 5 HOUR AS DATE) AS TIMESTAMP) AS posting_date,
       day AS processing_date,
       CASE WHEN r_typ = 'source_system' AND r_source_id = 'RDM_DFLT' AND r_source_cd = 'CERTAPAY' AND r_eff
            THEN r_target_cd ELSE 'UNKN' END AS source_system_cd,
       COALESCE(r_full_name, 'UNKN') AS cust1_bank_name,
       COALESCE(r_full_name, 'UNKN') AS cust2_bank_name,
       COALESCE(r_full_name, 'UNKN') AS instrg_agent_clearing_system,
       payment_status AS txn_status_code,
       l_acct_curr_amount AS acct_curr_amount,
       CAST(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 10)) AS DECIMAL(38, 2))::VARCHAR AS orig_curr_amount,
       CAST(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 10)) AS DECIMAL(38, 2))::VARCHAR AS cad_equivalent_amt,
       '0.00' AS orig_curr_cash_amount, '0.00' AS case_cad_equivalent_amt, '0.00' AS rules_cash_cad_equivalent_amt,
       l_cad_equivalent_amt AS rules_cad_equivalent_amt,
       '1' AS acct_to_cad_rate, '1' AS txn_to_acct_rate, '1' AS txn_to_cad_rate,
       CAST(NULL AS VARCHAR) AS fx_rate_exchange_rate,
       creditor_id AS addl_field_10, debtor_account AS addl_field_7, creditor_account AS addl_field_8,
       fraud_check_action AS addl_field_9
FROM j2

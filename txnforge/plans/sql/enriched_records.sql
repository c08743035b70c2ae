-- Enriched records for processing date 2024-06-30: both joins in their literal form, then every field rule.
WITH j1 AS (
    SELECT p.*, l.card_number AS l_card_number, l.user_id AS l_user_id, l.ecif_compisite_key AS l_ecif_compisite_key
    FROM payments p
    LEFT JOIN ledger l ON CASE WHEN p.transaction_id IS NOT NULL THEN p.transaction_id = l.source_transaction_id
                               ELSE p.cr_dr_ind = 'C' AND p.instructing_agent_fi <> 'CA000010'
                                    AND p.account_servicer_reference = l.source_transaction_id END
), j2 AS (
    SELECT j1.*, r.typ AS r_typ, r.source_id AS r_source_id, r.source_cd AS r_source_cd, r.target_cd AS r_target_cd,
           r.target_json.full_name AS r_full_name,
           COALESCE(DATE '2024-06-30' BETWEEN
                    try_cast(regexp_extract(r.effective_from, '^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$', 1) AS DATE)
                AND try_cast(regexp_extract(r.effective_to, '^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$', 1) AS DATE), false)
               AS r_eff
    FROM j1
    LEFT JOIN ref_codes r ON
        (r.source_id = 'CERTAPAY' AND r.typ = 'financial_institution_number'
         AND COALESCE(DATE '2024-06-30' BETWEEN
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
       CAST(acceptance_date_time - INTERVAL 5 HOUR AS DATE) AS posting_date,
       DATE '2024-06-30' AS processing_date,
       CASE WHEN r_typ = 'source_system' AND r_source_id = 'RDM_DFLT' AND r_source_cd = 'CERTAPAY' AND r_eff
            THEN r_target_cd ELSE 'UNKN' END AS source_system_cd,
       COALESCE(r_full_name, 'UNKN') AS cust1_bank_name,
       COALESCE(r_full_name, 'UNKN') AS cust2_bank_name,
       COALESCE(r_full_name, 'UNKN') AS instrg_agent_clearing_system,
       payment_status AS on_status_code, currency AS acct_curr_cd, currency AS orig_curr_cd,
       amount AS orig_curr_amount, amount AS cad_equivalent_amt, 0.0::DOUBLE AS cash_cad_equivalent_amt,
       1::INTEGER AS acct_to_cad_rate, 1::INTEGER AS txn_to_acct_rate, 1::INTEGER AS txn_to_cad_rate,
       '04' AS channel_cd, 'N' AS cash_code, 'YYYY-MM-DD' AS orig_process_date,
       CAST(NULL AS VARCHAR) AS x_tran_exchange_rate,
       l_card_number AS card_number, l_user_id AS user_id, creditor_id AS addi_field_10,
       l_ecif_compisite_key AS ecif_compisite_key
FROM j2

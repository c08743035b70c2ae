-- The matched reference row's bank name, or UNKN, per reference match.
SELECT p.src_txn_id, p.instructing_agent_fi, p.instructed_agent_fi, r.source_json.fl_num AS ref_fl_num,
       COALESCE(r.target_json.full_name, 'UNKN') AS cust1_bank_name,
       COALESCE(r.target_json.full_name, 'UNKN') AS cust2_bank_name,
       COALESCE(r.target_json.full_name, 'UNKN') AS instrg_agent_clearing_system
FROM payments p
LEFT JOIN ref_codes r ON
    (r.source_id = 'CERTAPAY' AND r.typ = 'financial_institution_number'
     AND COALESCE(DATE '2024-06-30' BETWEEN
                  try_cast(regexp_extract(r.effective_from, '^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$', 1) AS DATE)
              AND try_cast(regexp_extract(r.effective_to, '^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$', 1) AS DATE), false)
     AND p.instructing_agent_fi = r.source_json.fl_num)
    OR p.instructed_agent_fi = r.source_json.fl_num

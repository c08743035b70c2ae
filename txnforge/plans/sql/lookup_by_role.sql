-- Per payment, the bank names in force for each agent and the source-system code in force.
WITH cand AS (
    SELECT *, try_cast(regexp_extract(effective_from, '^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$', 1) AS DATE) AS from_day,
           COALESCE(DATE '2024-06-30' BETWEEN
                    try_cast(regexp_extract(effective_from, '^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$', 1) AS DATE)
                AND try_cast(regexp_extract(effective_to, '^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$', 1) AS DATE), false) AS eff
    FROM ref_codes
), winners AS (
    SELECT fl_num, full_name FROM (
        SELECT source_json.fl_num AS fl_num, target_json.full_name AS full_name,
               row_number() OVER (PARTITION BY source_json.fl_num
                                  ORDER BY from_day DESC, target_json.full_name DESC NULLS LAST) AS rn
        FROM cand
        WHERE typ = 'financial_institution_number' AND source_id = 'CERTAPAY' AND eff AND source_json.fl_num IS NOT NULL)
    WHERE rn = 1
), source_system AS (
    SELECT target_cd FROM (
        SELECT target_cd, row_number() OVER (ORDER BY from_day DESC, target_cd DESC NULLS LAST) AS rn
        FROM cand WHERE typ = 'source_system' AND source_id = 'RDM_DFLT' AND source_cd = 'CERTAPAY' AND eff)
    WHERE rn = 1
)
SELECT p.src_txn_id, p.instructing_agent_fi, p.instructed_agent_fi,
       COALESCE(w1.full_name, 'UNKN') AS cust1_bank_name,
       COALESCE(w2.full_name, 'UNKN') AS cust2_bank_name,
       CASE WHEN (SELECT count(*) FROM source_system) = 0 THEN 'UNKN'
            ELSE (SELECT target_cd FROM source_system) END AS source_system_cd
FROM payments p
LEFT JOIN winners w1 ON p.instructing_agent_fi = w1.fl_num
LEFT JOIN winners w2 ON p.instructed_agent_fi = w2.fl_num

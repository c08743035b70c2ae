-- Payments left-joined to reference rows through the guarded instructing arm or the unguarded instructed arm.
SELECT p.*, r.typ AS ref_typ, r.source_id AS ref_source_id, r.source_cd AS ref_source_cd, r.target_cd AS ref_target_cd,
       r.effective_from AS ref_effective_from, r.effectibve_to AS ref_effectibve_to, r.source_json AS ref_source_json,
       r.target_json AS ref_target_json, r.effective_to AS ref_effective_to
FROM payments p
LEFT JOIN ref_codes r ON
    (r.source_id = 'CERTAPAY' AND r.typ = 'financial_institution_number'
     AND COALESCE(DATE '2024-06-30' BETWEEN
                  try_cast(regexp_extract(r.effective_from, '^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$', 1) AS DATE)
              AND try_cast(regexp_extract(r.effective_to, '^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$', 1) AS DATE), false)
     AND p.instructing_agent_fi = r.source_json.fl_num)
    OR p.instructed_agent_fi = r.source_json.fl_num

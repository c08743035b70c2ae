-- target_cd of a matched, valid RDM_DFLT/CERTAPAY source-system row, else UNKN.
SELECT p.src_txn_id, p.instructed_agent_fi, r.typ AS ref_typ,
       CASE WHEN r.typ = 'source_system' AND r.source_id = 'RDM_DFLT' AND r.source_cd = 'CERTAPAY'
                 AND COALESCE(DATE '2024-06-30' BETWEEN
                      try_cast(regexp_extract(r.effective_from, '^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$', 1) AS DATE)
                  AND try_cast(regexp_extract(r.effective_to, '^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$', 1) AS DATE), false)
            THEN r.target_cd ELSE 'UNKN' END AS source_system_cd
FROM payments p
LEFT JOIN ref_codes r ON
    (r.source_id = 'CERTAPAY' AND r.typ = 'financial_institution_number'
     AND COALESCE(DATE '2024-06-30' BETWEEN
                  try_cast(regexp_extract(r.effective_from, '^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$', 1) AS DATE)
              AND try_cast(regexp_extract(r.effective_to, '^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$', 1) AS DATE), false)
     AND p.instructing_agent_fi = r.source_json.fl_num)
    OR p.instructed_agent_fi = r.source_json.fl_num

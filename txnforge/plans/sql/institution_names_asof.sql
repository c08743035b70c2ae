-- Per institution code, the valid CERTAPAY bank row with the latest start, then the greatest name.
WITH cand AS (
    SELECT *, try_cast(regexp_extract(effective_from, '^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$', 1) AS DATE) AS from_day
    FROM ref_codes
    WHERE typ = 'financial_institution_number' AND source_id = 'CERTAPAY' AND source_json.fl_num IS NOT NULL
      AND COALESCE(DATE '2024-06-30' BETWEEN
                   try_cast(regexp_extract(effective_from, '^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$', 1) AS DATE)
               AND try_cast(regexp_extract(effective_to, '^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$', 1) AS DATE), false)
), ranked AS (
    SELECT source_json.fl_num AS fl_num, target_json.full_name AS full_name, effective_from,
           row_number() OVER (PARTITION BY source_json.fl_num
                              ORDER BY from_day DESC, target_json.full_name DESC NULLS LAST, effective_from DESC) AS rn
    FROM cand
), versions AS (
    SELECT fl_num, count(*) AS versions
    FROM (SELECT DISTINCT source_json.fl_num AS fl_num, typ, source_id, source_cd, target_cd, effective_from,
                 effectibve_to, source_json, target_json, effective_to FROM cand)
    GROUP BY fl_num
)
SELECT r.fl_num, r.full_name, r.effective_from, v.versions
FROM ranked r JOIN versions v ON r.fl_num = v.fl_num
WHERE r.rn = 1

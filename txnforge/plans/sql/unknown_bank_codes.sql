-- Codes of payments without a reference match, and of matched reference rows without a name.
WITH numbered AS (
    SELECT row_number() OVER () AS n, instructing_agent_fi, instructed_agent_fi FROM payments
), matched AS (
    SELECT p.*, r.source_json.fl_num AS code, r.target_json.full_name AS name
    FROM numbered p
    LEFT JOIN ref_codes r ON
        (r.source_id = 'CERTAPAY' AND r.typ = 'financial_institution_number'
         AND COALESCE(DATE '2024-06-30' BETWEEN
                      try_cast(regexp_extract(r.effective_from, '^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$', 1) AS DATE)
                  AND try_cast(regexp_extract(r.effective_to, '^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$', 1) AS DATE), false)
         AND p.instructing_agent_fi = r.source_json.fl_num)
        OR p.instructed_agent_fi = r.source_json.fl_num
), affected AS (
    SELECT n, instructing_agent_fi AS institution_code FROM matched WHERE code IS NULL
    UNION SELECT n, instructed_agent_fi FROM matched WHERE code IS NULL
    UNION SELECT n, code FROM matched WHERE code IS NOT NULL AND name IS NULL
)
SELECT institution_code, count(*) AS payment_count FROM affected WHERE institution_code IS NOT NULL GROUP BY 1

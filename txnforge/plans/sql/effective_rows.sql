-- Each reference row with its validity on 2024-06-30: both bounds must read as yyyy-M-d dates.
SELECT typ, source_id, source_cd, target_cd, effective_from, effectibve_to, source_json, target_json, effective_to,
       COALESCE(DATE '2024-06-30' BETWEEN
                try_cast(regexp_extract(effective_from, '^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$', 1) AS DATE)
            AND try_cast(regexp_extract(effective_to, '^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$', 1) AS DATE),
                false) AS is_effective
FROM ref_codes

-- Every reference code row under the fixed 9-column schema.
SELECT typ, source_id, source_cd, target_cd, effective_from, effectibve_to, source_json, target_json, effective_to
FROM ref_codes

-- Payments by kind of ledger match, per posting date and direction.
WITH kinds AS (
    SELECT CAST(acceptance_date_time - INTERVAL 5 HOUR AS DATE) AS posting_date,
           CASE WHEN cr_dr_ind = 'CRDT' THEN 'C' WHEN cr_dr_ind = 'DBIT' THEN 'D' END AS cr_dr_code, amount,
           CASE WHEN transaction_id IN (SELECT source_transaction_id FROM ledger WHERE source_transaction_id IS NOT NULL) THEN 'id'
                WHEN transaction_id IS NULL AND cr_dr_ind = 'C' AND instructing_agent_fi <> 'CA000010'
                     AND account_servicer_reference IN (SELECT source_transaction_id FROM ledger WHERE source_transaction_id IS NOT NULL)
                THEN 'reference' ELSE 'none' END AS kind
    FROM payments
)
SELECT posting_date, cr_dr_code,
       count(*) FILTER (kind = 'id') AS id_count, COALESCE(sum(amount) FILTER (kind = 'id'), 0.0) AS id_amount,
       count(*) FILTER (kind = 'reference') AS reference_count,
       COALESCE(sum(amount) FILTER (kind = 'reference'), 0.0) AS reference_amount,
       count(*) FILTER (kind = 'none') AS unmatched_count,
       COALESCE(sum(amount) FILTER (kind = 'none'), 0.0) AS unmatched_amount
FROM kinds GROUP BY ALL

-- Calendar date of the acceptance time five hours behind UTC.
SELECT src_txn_id, acceptance_date_time, CAST(acceptance_date_time - INTERVAL 5 HOUR AS DATE) AS posting_date
FROM payments

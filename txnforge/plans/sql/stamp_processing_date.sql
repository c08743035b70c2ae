-- The run's processing date on every payment.
SELECT src_txn_id, DATE '2024-06-30' AS processing_date FROM payments

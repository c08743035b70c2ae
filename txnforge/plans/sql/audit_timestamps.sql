-- UTC date and time text of the acceptance time, and the run's update stamp.
SELECT src_txn_id, acceptance_date_time,
       strftime(acceptance_date_time, '%Y-%m-%d') AS utc_txn_date,
       strftime(acceptance_date_time, '%H:%M:%S') AS utc_txn_time,
       '2024-07-01 02:00:00' AS row_update_date
FROM payments

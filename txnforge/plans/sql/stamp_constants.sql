-- The fixed flags and codes of every record.
SELECT src_txn_id, 'YYYY-MM-DD' AS orig_process_date, 'N' AS loaded_to_cerebro, 'Y' AS loaded_to_hunter,
       '04' AS channel_cd, 'N' AS cash_code, CAST(NULL AS VARCHAR) AS x_tran_exchange_rate
FROM payments

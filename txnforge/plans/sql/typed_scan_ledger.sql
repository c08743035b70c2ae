-- Every ledger row; the returned view of the 64-column schema.
SELECT txn_id, account_number, holding_branch_key, account_key, source_transaction_id,
       execution_local_date_time, posting_date, cr_dr_code, msg_type_code, acct_curr_amount,
       cad_equivalent_amt, case_cad_equivalent_amt, acct_to_cad_rate, ecif_compisite_key,
       opp_account_number, opp_branch_key, txn_status_code, processing_date, instrg_agent_clearing_system,
       cust1_bank_name, cust2_bank_name, user_session_date_time, debtor_id, addl_field_10,
       fx_rate_exchange_rate, addl_field_7, addl_field_8, addl_field_9
FROM ledger

-- Every staged payment under the fixed 34-column schema.
SELECT cr_dr_ind, account_servicer_reference, src_txn_id, debtor_account, party_key, account_number,
       holding_branch_key, product_type_code, relation_type_cd, account_key, acceptance_date_time,
       msg_type_code, currency, amount, creditor_account, payment_status, interac_ref_num, creditor_name,
       creditor_mobile_no, debtor_email, creditor_email_phone, instructed_agent_fi, instructing_agent_fi,
       transaction_type, transaction_type_desc, debtor_name, debtor_legal_name, creditor_legal_name,
       creditor_memo, creditor_ip_address, creditor_id, debtor_id, fraud_check_action, transaction_id
FROM payments

-- Nineteen payment fields under their record names.
SELECT src_txn_id, payment_status AS on_status_code, interac_ref_num AS emit_transfer_cd,
       creditor_name AS emit_recipient_name, creditor_mobile_no AS recipient_sms, debtor_email AS sender_email,
       creditor_email_phone AS recipient_email, instructed_agent_fi AS instr_agent_id,
       instructing_agent_fi AS instrg_agent_clearing_system, transaction_type AS txn_status,
       transaction_type_desc AS txn_type, debtor_name AS sndr_agt_name, debtor_legal_name AS cust1_org_legal_name,
       creditor_legal_name AS cust2_org_legal_name, creditor_memo AS transaction_memo_line_1,
       creditor_ip_address AS client_ip_addr, creditor_id AS addi_field_10, debtor_account AS addi_field_7,
       creditor_account AS addi_field_8, fraud_check_action AS addi_field_9
FROM payments

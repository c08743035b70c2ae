-- Every account register row under the fixed 4-column schema.
SELECT ecif_composite_key, curr_plc_acc_num, holding_branch_key_source, product_type_code
FROM account_open

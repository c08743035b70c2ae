-- Payments per customer, posting date and direction.
WITH pp AS (
    SELECT account_number AS a, holding_branch_key AS b, product_type_code AS c, max(ecif_composite_key) AS k
    FROM party_products GROUP BY 1, 2, 3
), ao AS (
    SELECT curr_plc_acc_num AS a, holding_branch_key_source AS b, product_type_code AS c, max(ecif_composite_key) AS k
    FROM account_open GROUP BY 1, 2, 3
)
SELECT COALESCE(pp.k, ao.k) AS ecif_composite_key,
       CAST(p.acceptance_date_time - INTERVAL 5 HOUR AS DATE) AS posting_date,
       CASE WHEN p.cr_dr_ind = 'CRDT' THEN 'C' WHEN p.cr_dr_ind = 'DBIT' THEN 'D' END AS cr_dr_code,
       count(*) AS payment_count, sum(p.amount) AS total_amount
FROM payments p
LEFT JOIN pp ON p.account_number = pp.a AND p.holding_branch_key = pp.b AND p.product_type_code = pp.c
LEFT JOIN ao ON p.account_number = ao.a AND p.holding_branch_key = ao.b AND p.product_type_code = ao.c
GROUP BY ALL

-- One customer key per (account, branch, product): party links first, then the register.
WITH pp AS (
    SELECT account_number AS a, holding_branch_key AS b, product_type_code AS c, ecif_composite_key AS k
    FROM party_products
    WHERE account_number IS NOT NULL AND holding_branch_key IS NOT NULL AND product_type_code IS NOT NULL
), ao AS (
    SELECT curr_plc_acc_num AS a, holding_branch_key_source AS b, product_type_code AS c, ecif_composite_key AS k
    FROM account_open
    WHERE curr_plc_acc_num IS NOT NULL AND holding_branch_key_source IS NOT NULL AND product_type_code IS NOT NULL
), keys AS (
    SELECT a, b, c FROM pp UNION SELECT a, b, c FROM ao
), ppm AS (SELECT a, b, c, max(k) AS k FROM pp GROUP BY a, b, c),
   aom AS (SELECT a, b, c, max(k) AS k FROM ao GROUP BY a, b, c)
SELECT keys.a AS account_number, keys.b AS holding_branch_key, keys.c AS product_type_code,
       COALESCE(ppm.k, aom.k) AS ecif_composite_key,
       CASE WHEN ppm.k IS NOT NULL THEN 'party_products' WHEN aom.k IS NOT NULL THEN 'account_open' END AS source
FROM keys
LEFT JOIN ppm ON keys.a = ppm.a AND keys.b = ppm.b AND keys.c = ppm.c
LEFT JOIN aom ON keys.a = aom.a AND keys.b = aom.b AND keys.c = aom.c

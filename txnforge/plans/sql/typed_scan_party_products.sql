-- Every party-to-account link under the fixed 7-column schema.
SELECT party_key, account_number, holding_branch_key, product_type_code, relation_type_cd, amount_key,
       ecif_composite_key
FROM party_products

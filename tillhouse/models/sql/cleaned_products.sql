-- Every version of every product record, cleaned, with its raw key and stamps.
SELECT nullif(trim(product_code), '') AS product_code, nullif(trim(product), '') AS product_name,
       nullif(trim(COLUMNS(['category', 'subcategory'])), ''),
       _load_id AS load_id, _row_id, bronze_product.product_code AS raw_key
FROM bronze_product

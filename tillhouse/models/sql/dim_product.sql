(SELECT DISTINCT ON (product_code) * EXCLUDE (load_id, _row_id, raw_key)
 FROM cleaned_products WHERE product_code <> 'UNKNOWN' ORDER BY load_id DESC, _row_id DESC)
UNION ALL VALUES ('UNKNOWN', 'Unknown product', 'Unknown', 'Unknown')

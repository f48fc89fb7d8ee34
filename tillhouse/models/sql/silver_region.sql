SELECT DISTINCT ON (raw_key) * EXCLUDE (_row_id, raw_key) FROM cleaned_regions ORDER BY load_id DESC, _row_id DESC

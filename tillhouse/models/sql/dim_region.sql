(SELECT DISTINCT ON (region_code) * EXCLUDE (load_id, _row_id, raw_key)
 FROM cleaned_regions WHERE region_code <> 'UNKNOWN' ORDER BY load_id DESC, _row_id DESC)
UNION ALL VALUES ('UNKNOWN', 'Unknown', 'Unknown', 'Unknown', NULL, NULL, 'Unknown', 'Unknown')

-- Every version of every place, cleaned, with its raw key and stamps.
SELECT nullif(trim(COLUMNS(['region_code', 'city', 'state', 'country'])), ''),
       country_latitude, country_longitude, nullif(trim(COLUMNS(['region', 'market'])), ''),
       _load_id AS load_id, _row_id, bronze_region.region_code AS raw_key
FROM bronze_region

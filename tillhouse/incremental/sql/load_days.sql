-- The finished loads with their time and date in UTC.
SELECT load_id, make_timestamp(epoch_us(inserted_at)) AS finished_utc, finished_utc::DATE AS load_day FROM bronze_loads

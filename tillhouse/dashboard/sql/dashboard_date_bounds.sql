SELECT min(date_day) AS minimum_date, max(date_day) AS maximum_date FROM dim_date

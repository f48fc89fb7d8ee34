SELECT * EXCLUDE (state, country_latitude, country_longitude), country_latitude, country_longitude
FROM described_lines
WHERE year(order_date) = 2023 AND category = 'Kitchen' AND market = 'Northreach' AND segment = 'Consumer'

WITH per_load AS (
    SELECT DISTINCT ON (customer_id, load_id) customer_id, load_id,
           struct_pack(first_name, last_name, birth_date, marital_status, gender, email_address, annual_income,
                       education_level, occupation, is_home_owner) AS state
    FROM cleaned_customers WHERE customer_id <> 'UNKNOWN' ORDER BY _row_id DESC
)
SELECT customer_id, (row_number() OVER loads)::INT AS version, state.*, load_id AS valid_from_load,
       lead(load_id) OVER loads AS valid_to_load, valid_to_load IS NULL AS is_current
FROM (FROM per_load QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY load_id))
WINDOW loads AS (PARTITION BY customer_id ORDER BY load_id)

-- Every version of every customer record, cleaned, with its raw key and stamps.
SELECT nullif(trim(customer_id), '') AS customer_id,
       nullif(trim(first_name), '') AS first_name, nullif(trim(last_name), '') AS last_name, birth_date,
       MAP {'m': 'Married', 's': 'Single'}[lower(trim(marital_status))] AS marital_status,
       MAP {'m': 'Male', 'f': 'Female'}[lower(trim(gender))] AS gender,
       nullif(lower(trim(email_address)), '') AS email_address, annual_income,
       nullif(trim(education_level), '') AS education_level, nullif(trim(occupation), '') AS occupation,
       MAP {'y': true, 'n': false}[lower(trim(home_owner))] AS is_home_owner,
       _load_id AS load_id, _row_id, bronze_customer.customer_id AS raw_key
FROM bronze_customer

WITH fresh AS (
    SELECT DISTINCT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name, birth_date,
           MAP {'m': 'Married', 's': 'Single'}[lower(marital_status)] AS marital_status,
           MAP {'m': 'Male', 'f': 'Female'}[lower(gender)] AS gender, lower(email_address) AS email_address,
           annual_income, education_level, occupation, MAP {'y': true, 'n': false}[lower(home_owner)] AS is_home_owner
    FROM (SELECT nullif(trim(COLUMNS(* EXCLUDE (birth_date, annual_income))), ''), birth_date, annual_income
          FROM source_customer)
    WHERE customer_id <> 'UNKNOWN'
), actions AS (
    SELECT customer_id,
           CASE WHEN count(*) > 1 THEN 'conflict'
                WHEN customer_id NOT IN (SELECT customer_id FROM dim_customer) THEN 'inserted'
                WHEN customer_id IN (SELECT customer_id FROM (FROM fresh EXCEPT FROM dim_customer)) THEN 'updated'
                ELSE 'unchanged' END AS merge_action
    FROM fresh GROUP BY customer_id
)
SELECT * FROM fresh JOIN actions USING (customer_id) WHERE merge_action IN ('inserted', 'updated')
UNION ALL
SELECT dim_customer.*, coalesce(merge_action, if(customer_id = 'UNKNOWN', 'unchanged', 'deleted'))
FROM dim_customer LEFT JOIN actions USING (customer_id) WHERE merge_action IS DISTINCT FROM 'updated'

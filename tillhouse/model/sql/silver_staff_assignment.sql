SELECT * EXCLUDE (run_date) REPLACE ($amount(total_value) AS total_value)
FROM typed_assignments

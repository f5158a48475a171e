SELECT staff_id, staff_name, store_name, $title(staff_name) AS staff_name_clean,
    min(assignment_timestamp) OVER (PARTITION BY staff_id) AS first_seen_date,
    max(assignment_timestamp) OVER (PARTITION BY staff_id) AS last_seen_date
FROM silver_staff_assignment
WHERE staff_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY row_no) = 1

WITH homes AS (
    SELECT staff_id, date_trunc('month', assignment_timestamp)::DATE AS month_start, store_name
    FROM silver_staff_assignment
    WHERE staff_id IS NOT NULL AND assignment_timestamp IS NOT NULL AND store_name <> ''
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY staff_id, month_start ORDER BY count(*) DESC, store_name) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY staff_id ORDER BY month_start)
        - row_number() OVER (PARTITION BY staff_id, store_name ORDER BY month_start) AS island
    FROM homes
), versions AS (
    SELECT staff_id, store_name, min(month_start) AS valid_from, count(*) AS active_months
    FROM islands
    GROUP BY staff_id, store_name, island
)
SELECT staff_id, (row_number() OVER in_time)::INT AS version_no, store_name, valid_from,
    lead(valid_from) OVER in_time AS valid_to, lead(valid_from) OVER in_time IS NULL AS is_current,
    active_months
FROM versions
WINDOW in_time AS (PARTITION BY staff_id ORDER BY valid_from)

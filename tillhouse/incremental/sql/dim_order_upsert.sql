WITH offers AS (
    SELECT *
    FROM typed_assignments
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, order_id ORDER BY row_no) = 1 AND fecha IS NOT NULL
)
SELECT order_id, fecha AS order_timestamp, fecha::DATE AS order_date, $hour_key(fecha) AS time_id,
    store_name, num_items, $amount(total_value) AS total_value,
    min(run_date) OVER (PARTITION BY order_id) AS first_run_date, run_date AS last_run_date,
    count(*) OVER (PARTITION BY order_id) AS export_count
FROM offers
QUALIFY run_date = max(run_date) OVER (PARTITION BY order_id)

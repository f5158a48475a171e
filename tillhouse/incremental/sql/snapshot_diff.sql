WITH snapshots AS (
    SELECT *
    FROM assignments_with_schema_drift
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, order_id ORDER BY row_no) = 1 AND fecha IS NOT NULL
), steps AS (
    SELECT run_date AS later, lag(run_date) OVER (ORDER BY run_date) AS earlier
    FROM routed_files
    WHERE status = 'ingested' AND dataset = 'orders_with_staff_assignment'
    QUALIFY earlier IS NOT NULL
)
SELECT later AS run_date, order_id, earlier AS previous_run_date,
    CASE WHEN o.row_no IS NULL THEN 'added' WHEN n.row_no IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    o.store_name AS old_store, n.store_name AS new_store,
    o.total_value::DOUBLE AS old_value, n.total_value::DOUBLE AS new_value
FROM (SELECT * FROM snapshots JOIN steps ON run_date = earlier) o
FULL JOIN (SELECT * FROM snapshots JOIN steps ON run_date = later) n USING (earlier, later, order_id)
WHERE (o.fecha, o.store_name, o.num_items, o.total_value)
    IS DISTINCT FROM (n.fecha, n.store_name, n.num_items, n.total_value)

WITH whole_rows AS (
    SELECT 'order_items' AS dataset, run_date, row_no, COLUMNS(* EXCLUDE (run_date, row_no))::VARCHAR
    FROM order_items
    UNION ALL BY NAME
    SELECT 'order_itemmeta' AS dataset, run_date, row_no, COLUMNS(* EXCLUDE (run_date, row_no))::VARCHAR
    FROM order_itemmeta
    UNION ALL BY NAME
    SELECT 'post_with_hours' AS dataset, run_date, row_no, COLUMNS(* EXCLUDE (run_date, row_no))::VARCHAR
    FROM post_with_hours
    UNION ALL BY NAME
    SELECT 'orders_with_staff_assignment' AS dataset, run_date, row_no,
        COLUMNS(* EXCLUDE (run_date, row_no))::VARCHAR
    FROM orders_with_staff_assignment
), record_cells AS (
    SELECT *, unnest(list_distinct(column_names)) AS name
    FROM parsed_records
    WHERE status = 'ingested' AND reason IS NULL
), cells AS (
    SELECT 'table' AS origin, dataset, run_date, row_no, if(name = 'id', 'ID', name) AS name, value
    FROM whole_rows UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (dataset, run_date, row_no))))
    UNION ALL
    SELECT 'record', dataset, run_date, row_no, name, field_values[list_position(column_names, name)]
    FROM record_cells
), contents AS (
    SELECT dataset, run_date, coalesce(list([name, value] ORDER BY name) FILTER (value NOT NULL), []) AS content
    FROM cells
    GROUP BY origin, dataset, run_date, row_no
), covered AS (
    SELECT dataset, run_date, min(run_date) OVER later AS recurs_on
    FROM contents
    WINDOW later AS (
        PARTITION BY dataset, content ORDER BY run_date
        RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND UNBOUNDED FOLLOWING
    )
)
SELECT run_date, dataset, count(*) AS row_count, count(recurs_on) AS covered_rows,
    max(recurs_on) AS covered_by,
    bool_and(count(*) = count(recurs_on)) OVER (PARTITION BY run_date) AS archivable
FROM covered
GROUP BY run_date, dataset

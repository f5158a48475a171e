WITH named AS (
    SELECT product_id, date_trunc('month', order_date)::DATE AS month_start,
        $title(order_item_name) AS product_name
    FROM dated_product_lines
    WHERE order_item_name <> ''
), winners AS (
    SELECT product_id, month_start, product_name
    FROM named
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY product_id, month_start ORDER BY count(*) DESC, product_name) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY month_start)
        - row_number() OVER (PARTITION BY product_id, product_name ORDER BY month_start) AS island
    FROM winners
), versions AS (
    SELECT product_id, product_name, min(month_start) AS valid_from, count(*) AS active_months
    FROM islands
    GROUP BY product_id, product_name, island
)
SELECT product_id, (row_number() OVER in_time)::INT AS version_no, product_name, valid_from,
    lead(valid_from) OVER in_time AS valid_to, lead(valid_from) OVER in_time IS NULL AS is_current,
    active_months
FROM versions
WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from)

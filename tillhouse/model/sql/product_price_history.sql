WITH subtotals AS (
    SELECT order_item_id, regexp_full_match($clean(line_subtotal), '[+-]?[0-9]+\.[0-9]{1,2}') AS mistyped
    FROM chosen_meta_values
), sales AS (
    SELECT * FROM dated_product_lines JOIN subtotals USING (order_item_id)
    WHERE quantity > 0 AND line_subtotal > 0
), winners AS (
    SELECT product_id, date_trunc('month', order_date)::DATE AS month_start,
        ((line_subtotal * 10000)::HUGEINT + 50::HUGEINT * quantity) // (100::HUGEINT * quantity) AS cents
    FROM sales
    WHERE NOT mistyped
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY product_id, month_start ORDER BY count(*) DESC, cents) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY month_start)
        - row_number() OVER (PARTITION BY product_id, cents ORDER BY month_start) AS island
    FROM winners
), versions AS (
    SELECT product_id, cents, min(month_start) AS valid_from, count(*) AS active_months
    FROM islands
    GROUP BY product_id, cents, island
)
SELECT product_id, (row_number() OVER in_time)::INT AS version_no, cents / 100 AS list_price, valid_from,
    lead(valid_from) OVER in_time AS valid_to, lead(valid_from) OVER in_time IS NULL AS is_current,
    active_months,
    (SELECT count(*) FROM sales WHERE mistyped AND sales.product_id = versions.product_id) AS mistyped_sales
FROM versions
WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from)

-- Every product in every calendar month of the orders, with zeros where it has no lines.
SELECT product_id, month_start, count(order_item_id) AS line_count, $total(quantity) AS units,
    $total(line_total) AS revenue
FROM (
    SELECT product_id,
        unnest((SELECT list(DISTINCT date_trunc('month', order_date)) FROM order_calendar)) AS month_start
    FROM (SELECT DISTINCT product_id FROM dated_product_lines)
    UNION ALL BY NAME
    SELECT *, date_trunc('month', order_date) AS month_start FROM dated_product_lines
)
GROUP BY product_id, month_start

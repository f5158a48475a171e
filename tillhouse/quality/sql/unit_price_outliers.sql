WITH sales AS (
    SELECT *, ((line_total * 20000)::HUGEINT + quantity) // (2::HUGEINT * quantity) AS price
    FROM product_lines
    WHERE quantity > 0 AND line_total > 0
), prices AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS middle, count(*) AS product_sales
    FROM sales
    GROUP BY product_id
)
SELECT order_item_id, order_id, product_id, quantity, line_total::DOUBLE AS line_total, unit_price,
    middle / 10000 AS median_unit_price, product_sales
FROM sales JOIN prices USING (product_id)
WHERE price > 0 AND price >= 5 * middle

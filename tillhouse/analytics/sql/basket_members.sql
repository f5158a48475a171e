SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS product_baskets,
    count(DISTINCT order_id) OVER () AS all_baskets
FROM (SELECT DISTINCT order_id, product_id FROM product_lines WHERE order_id IS NOT NULL)

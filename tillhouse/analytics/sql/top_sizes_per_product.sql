WITH sold AS (
    SELECT order_item_name, order_item_size, sum(quantity)::BIGINT AS units
    FROM distinct_lines
    WHERE order_item_name <> '' AND order_item_size <> ''
    GROUP BY 1, 2
    HAVING units > 0
)
SELECT order_item_name,
    (row_number() OVER (PARTITION BY order_item_name ORDER BY units DESC, order_item_size))::INT AS size_rank,
    order_item_size, units, units / sum(units) OVER (PARTITION BY order_item_name) AS unit_share
FROM sold
QUALIFY size_rank <= 3

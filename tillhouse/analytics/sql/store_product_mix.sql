WITH cells AS (
    SELECT store_name, product_id, $total(quantity)::BIGINT AS units, $total(line_total)::DOUBLE AS revenue
    FROM dated_product_lines
    GROUP BY 1, 2
)
SELECT *, units / nullif(sum(units) OVER (PARTITION BY store_name), 0) AS share_of_store,
    units / nullif(sum(units) OVER (PARTITION BY product_id), 0) AS share_of_product
FROM cells

WITH products AS (
    SELECT product_id, sum(line_total) AS own FROM product_lines GROUP BY product_id HAVING own > 0
), ranked AS (
    SELECT *, row_number() OVER falling AS revenue_rank, sum(own) OVER falling AS so_far,
        sum(own) OVER () AS everything
    FROM products
    WINDOW falling AS (ORDER BY own DESC, product_id)
)
SELECT product_id, own::DOUBLE AS revenue, revenue_rank, so_far::DOUBLE / everything AS cumulative_share,
    CASE
        WHEN so_far - own < everything * 0.80 THEN 'A'
        WHEN so_far - own < everything * 0.95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked

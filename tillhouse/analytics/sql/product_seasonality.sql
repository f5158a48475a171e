WITH means AS (
    SELECT DISTINCT product_id, month(month_start)::INT AS month_of_year,
        avg(units) OVER (PARTITION BY product_id, month(month_start)) AS mean_units,
        avg(units) OVER (PARTITION BY product_id) AS overall
    FROM product_months
), indexed AS (
    SELECT product_id, month_of_year, mean_units, mean_units / overall AS season_index,
        stddev_pop(mean_units / overall) OVER (PARTITION BY product_id) AS spread
    FROM means
    WHERE overall > 0
)
SELECT *, dense_rank() OVER (ORDER BY round(spread, 6) DESC, product_id) AS spread_rank FROM indexed

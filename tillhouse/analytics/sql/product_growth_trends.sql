WITH fits AS (
    SELECT product_id, sum(revenue)::DOUBLE AS revenue, count(*) FILTER (line_count > 0) AS active_months,
        CASE WHEN count(*) > 1
            THEN regr_slope(revenue, year(month_start) * 12 + month(month_start)) END AS fitted
    FROM product_months
    GROUP BY product_id
)
SELECT product_id, revenue, active_months, $snap(fitted) AS slope,
    CASE WHEN slope > 0 THEN 'growing' WHEN slope < 0 THEN 'declining' ELSE 'flat' END AS direction
FROM fits

WITH series AS (
    SELECT product_id, order_date, $total(quantity) AS units, order_date - max(order_date) OVER () AS day_no
    FROM (
        SELECT product_id, unnest((SELECT list(order_date) FROM order_calendar)) AS order_date
        FROM (SELECT DISTINCT product_id FROM dated_product_lines)
        UNION ALL BY NAME
        SELECT product_id, order_date, quantity FROM dated_product_lines
    )
    GROUP BY product_id, order_date
), fits AS (
    SELECT product_id, max(order_date) AS latest, if(count(*) > 1, regr_slope(units, day_no), 0) AS slope,
        avg(units) - slope * avg(day_no) AS intercept, unnest(range(1, 8))::INT AS days_ahead
    FROM series
    GROUP BY product_id
)
SELECT product_id, latest + days_ahead AS forecast_date, $snap(fits.slope) AS slope,
    greatest(intercept + fits.slope * days_ahead, 0) AS forecast_units
FROM fits

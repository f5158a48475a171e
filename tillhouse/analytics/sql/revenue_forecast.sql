WITH series AS (
    SELECT *, order_date - max(order_date) OVER () AS day_no FROM daily_totals
), fit AS (
    SELECT max(order_date) AS latest, if(count(*) > 1, regr_slope(revenue, day_no), 0) AS slope,
        avg(revenue) - slope * avg(day_no) AS intercept, unnest(range(1, 31))::INT AS days_ahead
    FROM series
    HAVING count(*) > 0
)
SELECT latest + days_ahead AS forecast_date, days_ahead, intercept + slope * days_ahead AS forecast_revenue,
    sum(intercept + slope * days_ahead) OVER (ORDER BY days_ahead) AS cumulative_revenue
FROM fit

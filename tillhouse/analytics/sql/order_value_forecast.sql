WITH points AS (
    SELECT date_trunc('week', order_date)::DATE AS monday, avg(total_value) AS mean_value
    FROM dim_order
    WHERE total_value IS NOT NULL
    GROUP BY 1
), numbered AS (
    SELECT *, (monday - max(monday) OVER ()) / 7 AS week_no FROM points
), fit AS (
    SELECT max(monday) AS latest, count(*) AS point_count,
        if(count(*) > 1, regr_slope(mean_value, week_no), 0) AS slope,
        avg(mean_value) - slope * avg(week_no) AS intercept, unnest([1, 2, 3, 4]) AS weeks_ahead
    FROM numbered
    HAVING count(*) > 0
)
SELECT latest + 7 * weeks_ahead AS week_start, weeks_ahead,
    intercept + slope * weeks_ahead AS forecast_value, slope, point_count
FROM fit

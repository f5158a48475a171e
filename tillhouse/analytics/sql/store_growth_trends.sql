WITH weeks AS (
    SELECT store_name, week_start, $total(total_value) AS revenue
    FROM (
        SELECT store_name,
            unnest((SELECT list(DISTINCT date_trunc('week', order_date)) FROM order_calendar)) AS week_start
        FROM (SELECT DISTINCT store_name FROM dim_order)
        UNION ALL BY NAME
        SELECT *, date_trunc('week', order_date) AS week_start FROM dim_order
    )
    GROUP BY store_name, week_start
), fits AS (
    SELECT store_name, avg(revenue)::DOUBLE AS mean_weekly_revenue,
        CASE WHEN count(*) > 1 THEN regr_slope(revenue, epoch(week_start) / 604800) END AS fitted
    FROM weeks
    GROUP BY store_name
)
SELECT store_name, mean_weekly_revenue, $snap(fitted) AS slope,
    CASE WHEN mean_weekly_revenue > 0 THEN slope / mean_weekly_revenue END AS weekly_growth,
    CASE WHEN slope > 0 THEN 'growing' WHEN slope < 0 THEN 'declining' ELSE 'flat' END AS direction
FROM fits

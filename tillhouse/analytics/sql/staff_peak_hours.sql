WITH timed AS (
    SELECT *, hour(assignment_timestamp) AS hour_of_day
    FROM handled_orders
    WHERE assignment_timestamp IS NOT NULL
), marked AS (
    SELECT *, hour_of_day IN (
        SELECT hour_of_day FROM timed GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 3
    ) AS at_peak
    FROM timed
)
SELECT staff_id, staff_name_clean, count(*) FILTER (at_peak) AS peak_orders,
    coalesce(sum(total_value) FILTER (at_peak), 0)::DOUBLE AS peak_value, peak_orders / count(*) AS peak_share,
    row_number() OVER (ORDER BY peak_orders DESC, staff_id) AS peak_rank
FROM marked JOIN dim_staff USING (staff_id)
GROUP BY 1, 2
HAVING peak_orders > 0

WITH histories AS (
    SELECT list($clean(post_status) ORDER BY row_no) AS states,
        list($time(post_modified) ORDER BY row_no) AS times
    FROM post_with_hours
    WHERE post_type = 'shop_order' AND id IS NOT NULL
    GROUP BY id
), moves AS (
    SELECT states[1] AS first_status, states[-1] AS last_status,
        CASE WHEN first_status IS DISTINCT FROM last_status AND times[-1] >= times[1]
            THEN date_diff('second', times[1], times[-1]) END AS duration
    FROM histories
)
SELECT first_status, last_status, count(*) AS order_count,
    count(*) / sum(count(*)) OVER (PARTITION BY first_status) AS order_share,
    count(duration) AS timed_orders, avg(duration) AS mean_seconds,
    list(duration ORDER BY duration)[(count(duration) + 1) // 2] AS median_seconds,
    list(duration ORDER BY duration)[(9 * count(duration) + 9) // 10] AS p90_seconds
FROM moves
GROUP BY first_status, last_status

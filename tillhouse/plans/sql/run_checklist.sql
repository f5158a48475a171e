WITH checks AS (
    SELECT run_date, layer, object_name, row_count AS observed,
        (CASE layer WHEN 'bronze' THEN row_count >= 0 WHEN 'audit' THEN row_count = 0 ELSE row_count > 0 END)
            IS TRUE AS passed
    FROM run_objects
)
SELECT * FROM checks
UNION ALL
SELECT run_date, 'verdict', 'all', count(*) FILTER (NOT passed), bool_and(passed) FROM checks GROUP BY run_date

SELECT run_date,
    CASE
        WHEN count(*) FILTER (f.status = 'ingested') < 4 THEN 'missing_source'
        WHEN run_date IN (SELECT run_date FROM snapshot_orders WHERE fecha IS NULL) THEN 'failed_check'
        ELSE 'published'
    END AS status
FROM routed_files f
GROUP BY run_date

SELECT relationship, missing_key, count(*) AS orphan_rows
FROM orphan_fact_rows
GROUP BY ALL

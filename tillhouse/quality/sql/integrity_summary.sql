SELECT relationship, count(is_orphan) AS fact_rows, count(*) FILTER (is_orphan) AS orphans
FROM relationships LEFT JOIN foreign_key_uses USING (relationship)
GROUP BY relationship

SELECT row_no, run_date, dataset, field_values
FROM parsed_records
WHERE status = 'ingested' AND reason IS NULL

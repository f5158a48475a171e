SELECT * FROM distinct_lines WHERE product_id IS NOT NULL

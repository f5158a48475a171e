"""Business analytics built on the star schema.

Order revenue is `total_value` and product revenue is `line_total`. Nulls count as 0, returns are subtracted,
ties are broken by key, and "today" is the latest date in the data, never the system date.
"""

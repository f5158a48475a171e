WITH candidates AS (
    SELECT *, unnest(products) AS consequent FROM frequent_product_sets WHERE len(products) > 1
)
SELECT array_to_string(given.products, ',') AS antecedent_ids, consequent, c.basket_count, c.support,
    c.basket_count / given.basket_count AS confidence, confidence / expected.support AS lift
FROM candidates c
JOIN frequent_product_sets given ON given.products = [p FOR p IN c.products IF p <> consequent]
JOIN frequent_product_sets expected ON expected.products = [consequent]
WHERE c.basket_count * 5 >= given.basket_count

SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size, basket_count, support
FROM frequent_product_sets
WHERE len(products) > 1

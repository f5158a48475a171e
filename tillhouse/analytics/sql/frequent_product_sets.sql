WITH RECURSIVE held AS (
    SELECT order_id, [product_id] AS products, all_baskets
    FROM basket_members
    WHERE product_baskets >= greatest(5, all_baskets / 1000)
    UNION ALL
    SELECT order_id, list_append(products, product_id) AS grown, held.all_baskets
    FROM held JOIN basket_members USING (order_id)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= greatest(5, held.all_baskets / 1000)
)
SELECT products, count(*) AS basket_count, count(*) / all_baskets AS support
FROM held
GROUP BY products, all_baskets

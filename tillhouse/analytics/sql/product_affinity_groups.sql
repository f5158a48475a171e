WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS neighbour
    FROM basket_pairs
    WHERE pair_baskets >= 3 AND pair_baskets * 20 >= baskets_a + baskets_b - pair_baskets
), reach (origin, product_id) AS (
    SELECT DISTINCT product_id, product_id FROM basket_members
    UNION
    SELECT origin, neighbour FROM reach JOIN links USING (product_id)
)
SELECT origin AS product_id, min(reach.product_id) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.product_id = origin) AS link_count
FROM reach
GROUP BY origin

WITH broken AS (
    SELECT *, 'id_null' AS rule FROM product_feed WHERE id IS NULL
    UNION ALL
    SELECT *, 'title_null' FROM product_feed WHERE title IS NULL
    UNION ALL
    SELECT *, 'price_not_finite' FROM product_feed WHERE NOT isfinite(price)
    UNION ALL
    SELECT *, 'price_overflow' FROM product_feed
    WHERE isfinite(price) AND abs(price) >= 99999999.995
)
SELECT feed_seq, rule, load_id, id,
       feed_seq = min(feed_seq) OVER (PARTITION BY load_id) AS aborts_load,
       (SELECT count(*) FROM product_feed f WHERE f.load_id = broken.load_id) AS load_rows
FROM broken

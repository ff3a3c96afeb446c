WITH checked AS (
    SELECT *,
           TRY_CAST(price::VARCHAR AS DECIMAL(10, 2)) AS rounded,
           id IS NULL OR title IS NULL OR (price IS NOT NULL AND rounded IS NULL) AS bad
    FROM product_feed
),
writes AS (
    SELECT id, title, rounded AS price, fetched_at, load_id, feed_seq
    FROM checked
    WHERE load_id NOT IN (SELECT load_id FROM checked WHERE bad)
    UNION ALL
    SELECT id, title, price, fetched_at, NULL, NULL FROM products
),
latest AS (
    SELECT id, title, price, fetched_at
    FROM writes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_id DESC NULLS LAST, feed_seq DESC) = 1
)
SELECT *, count(*) OVER () AS total_rows FROM latest ORDER BY id

WITH checked AS (
    SELECT *,
           TRY_CAST(price::VARCHAR AS DECIMAL(10, 2)) AS rounded,
           id IS NULL OR title IS NULL OR (price IS NOT NULL AND rounded IS NULL) AS bad
    FROM product_feed
),
observations AS (
    SELECT id, rounded AS price, fetched_at, feed_seq
    FROM checked
    WHERE load_id NOT IN (SELECT load_id FROM checked WHERE bad)
    UNION ALL
    SELECT id, price, fetched_at, NULL FROM products
),
openings AS (
    SELECT *
    FROM observations
    WINDOW w AS (PARTITION BY id ORDER BY fetched_at, feed_seq NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w
)
SELECT id,
       row_number() OVER w AS version_no,
       price,
       lag(price) OVER w AS previous_price,
       fetched_at AS valid_from,
       lead(fetched_at) OVER w AS valid_to
FROM openings
WINDOW w AS (PARTITION BY id ORDER BY fetched_at, feed_seq NULLS FIRST)

WITH checked AS (
    SELECT *,
           TRY_CAST(price::VARCHAR AS DECIMAL(10, 2)) AS rounded,
           id IS NULL OR title IS NULL OR (price IS NOT NULL AND rounded IS NULL) AS bad
    FROM product_feed
),
loads AS (
    SELECT load_id, count(*) AS submitted_rows, count(*) FILTER (bad) AS bad_rows
    FROM checked
    GROUP BY load_id
),
writes AS (
    SELECT DISTINCT load_id, id,
           load_id = min(load_id) OVER (PARTITION BY id)
               AND id NOT IN (SELECT id FROM products) AS inserts
    FROM checked JOIN loads USING (load_id)
    WHERE bad_rows = 0
),
counted AS (
    SELECT load_id, submitted_rows, bad_rows, bad_rows = 0 AS committed,
           count(*) FILTER (inserts) AS inserted,
           count(*) FILTER (NOT inserts) AS updated
    FROM loads LEFT JOIN writes USING (load_id)
    GROUP BY load_id, submitted_rows, bad_rows
)
SELECT *,
       ((SELECT count(*) FROM products) + sum(inserted) OVER (ORDER BY load_id))::BIGINT
           AS table_rows
FROM counted

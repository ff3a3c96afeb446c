WITH entries AS (
    SELECT DISTINCT order_id, lsn,
           (committed_at AT TIME ZONE 'UTC')::DATE AS commit_day,
           IF(op = 'D', NULL, (ordered_at AT TIME ZONE 'UTC')::DATE) AS order_day,
           coalesce(amount, 0) AS amount
    FROM order_changes
    UNION ALL
    SELECT order_id, NULL, NULL, (ordered_at AT TIME ZONE 'UTC')::DATE, amount FROM stg_orders
),
moves AS (
    SELECT commit_day, order_day, 1 AS n, amount FROM entries
    UNION ALL
    SELECT lead(commit_day) OVER (PARTITION BY order_id ORDER BY lsn NULLS FIRST),
           order_day, -1, -amount
    FROM entries
)
SELECT commit_day, order_day, sum(n)::BIGINT AS count_delta, sum(amount) AS amount_delta
FROM moves
WHERE commit_day IS NOT NULL AND order_day IS NOT NULL
GROUP BY commit_day, order_day
HAVING sum(n) != 0 OR sum(amount) != 0

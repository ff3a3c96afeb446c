WITH writes AS (
    SELECT order_id, lsn, (committed_at AT TIME ZONE 'UTC')::DATE AS commit_day, op, status, amount
    FROM order_changes
    UNION ALL
    SELECT order_id, NULL, NULL, 'I', status, amount FROM stg_orders
),
days AS (
    SELECT unnest(generate_series(min(commit_day), max(commit_day), INTERVAL 1 DAY))::DATE
               AS snapshot_day
    FROM writes
),
standing AS (
    SELECT snapshot_day, op, coalesce(lower(trim(status, ' ')), '') AS status, amount
    FROM days JOIN writes ON coalesce(commit_day, DATE '-infinity') <= snapshot_day
    QUALIFY row_number() OVER (PARTITION BY snapshot_day, order_id ORDER BY lsn DESC NULLS LAST) = 1
)
SELECT snapshot_day, status, count(*) AS order_count, sum(coalesce(amount, 0)) AS amount
FROM standing
WHERE op != 'D'
GROUP BY snapshot_day, status

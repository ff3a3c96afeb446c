WITH entries AS (
    SELECT DISTINCT order_id, lsn, committed_at, op != 'D' AS present,
           customer_id, status, amount, ordered_at
    FROM order_changes
    UNION ALL
    SELECT order_id, NULL, NULL, true, customer_id, status, amount, ordered_at FROM stg_orders
),
effective AS (
    SELECT *
    FROM entries
    WINDOW w AS (PARTITION BY order_id ORDER BY lsn NULLS FIRST)
    QUALIFY NOT (
        present AND lag(present, 1, false) OVER w
        AND customer_id IS NOT DISTINCT FROM lag(customer_id) OVER w
        AND status IS NOT DISTINCT FROM lag(status) OVER w
        AND amount IS NOT DISTINCT FROM lag(amount) OVER w
        AND ordered_at IS NOT DISTINCT FROM lag(ordered_at) OVER w)
)
SELECT order_id,
       count(*) FILTER (present) OVER w AS version_no,
       customer_id, status, amount, ordered_at,
       lsn AS from_lsn,
       lead(lsn) OVER w AS to_lsn,
       committed_at AS valid_from,
       lead(committed_at) OVER w AS valid_to,
       lead(lsn) OVER w IS NULL AS is_current
FROM effective
WINDOW w AS (PARTITION BY order_id ORDER BY lsn NULLS FIRST)
QUALIFY present

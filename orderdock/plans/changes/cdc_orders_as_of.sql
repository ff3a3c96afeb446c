WITH changes AS (
    SELECT *, committed_at >= TIMESTAMPTZ '2026-03-20 12:00:00+00' AS later FROM order_changes
),
present AS (
    SELECT order_id, customer_id, status, amount, ordered_at, lsn AS last_lsn
    FROM changes
    WHERE NOT later
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY lsn DESC) = 1 AND op != 'D'
    UNION ALL
    SELECT order_id, customer_id, status, amount, ordered_at, NULL
    FROM stg_orders
    WHERE order_id NOT IN (SELECT order_id FROM changes WHERE NOT later)
)
SELECT *, order_id IN (SELECT order_id FROM changes WHERE later) AS changed_later FROM present

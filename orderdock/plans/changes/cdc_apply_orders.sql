SELECT order_id, customer_id, status, amount, ordered_at, lsn AS last_lsn
FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY lsn DESC) = 1 AND op != 'D'
UNION ALL
SELECT order_id, customer_id, status, amount, ordered_at, NULL
FROM stg_orders
WHERE order_id NOT IN (SELECT order_id FROM order_changes)

SELECT order_id,
       IF(op = 'D', NULL, customer_id) AS customer_id,
       IF(op = 'D', NULL, status) AS status,
       IF(op = 'D', NULL, amount) AS amount,
       IF(op = 'D', NULL, ordered_at) AS ordered_at,
       lsn AS last_lsn,
       op = 'D' AS is_deleted
FROM order_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY lsn DESC) = 1
UNION ALL
SELECT order_id, customer_id, status, amount, ordered_at, NULL, false
FROM stg_orders
WHERE order_id NOT IN (SELECT order_id FROM order_changes)

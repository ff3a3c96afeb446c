SELECT order_id, customer_id,
       coalesce(nullif(lower(trim(status, ' ')), ''), 'unknown') AS status,
       round(amount, 2) AS amount,
       ordered_at,
       (ordered_at AT TIME ZONE 'UTC')::DATE AS order_day,
       row_number() OVER w AS customer_order_no,
       lag(ordered_at) OVER w AS previous_ordered_at,
       sum(round(amount, 2)) OVER w AS running_amount
FROM stg_orders
WINDOW w AS (PARTITION BY customer_id ORDER BY ordered_at, order_id)

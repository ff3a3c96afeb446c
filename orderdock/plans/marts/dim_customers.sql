SELECT customer_id,
       count(*) AS order_count,
       sum(IF(lower(trim(status, ' ')) IN ('cancelled', 'refunded'), 0, amount)) AS net_amount,
       min(ordered_at) AS first_ordered_at,
       max(ordered_at) AS last_ordered_at,
       count(DISTINCT (ordered_at AT TIME ZONE 'UTC')::DATE) AS active_days,
       last(order_id ORDER BY ordered_at, order_id) AS last_order_id,
       last(lower(trim(status, ' ')) ORDER BY ordered_at, order_id) AS last_status
FROM stg_orders
GROUP BY customer_id

WITH dated AS (
    SELECT *,
           (ordered_at AT TIME ZONE 'UTC')::DATE AS order_day,
           row_number() OVER (PARTITION BY customer_id ORDER BY ordered_at) = 1 AS is_first
    FROM stg_orders
),
days AS (
    SELECT order_day,
           count(*) AS order_count,
           count(DISTINCT customer_id) AS customers,
           count(*) FILTER (is_first) AS new_customers,
           sum(IF(lower(trim(status, ' ')) IN ('cancelled', 'refunded'), 0, amount)) AS revenue
    FROM dated
    GROUP BY order_day
)
SELECT *,
       (SELECT sum(revenue) FROM days d WHERE days.order_day - d.order_day BETWEEN 0 AND 6)
           AS revenue_7d,
       (SELECT sum(revenue) FROM days d WHERE d.order_day <= days.order_day) AS revenue_to_date
FROM days

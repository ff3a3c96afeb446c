WITH flagged AS (
    SELECT *, coalesce(ordered_at <= lag(ordered_at) OVER w + INTERVAL 60 SECONDS, false) AS suspect
    FROM stg_orders
    WINDOW w AS (PARTITION BY customer_id, amount ORDER BY ordered_at, order_id)
),
chained AS (
    SELECT *, count(*) FILTER (NOT suspect) OVER w AS chain_no
    FROM flagged
    WINDOW w AS (PARTITION BY customer_id, amount ORDER BY ordered_at, order_id)
)
SELECT order_id, customer_id, amount,
       first_value(order_id) OVER w AS original_order_id,
       row_number() OVER w - 1 AS copy_no,
       (epoch_us(ordered_at) - epoch_us(first_value(ordered_at) OVER w)) / 1e6 AS seconds_after
FROM chained
WINDOW w AS (PARTITION BY customer_id, amount, chain_no ORDER BY ordered_at, order_id)
QUALIFY suspect

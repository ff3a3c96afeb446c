WITH verdicts AS (
    SELECT 'status_accepted' AS test_name,
           lower(trim(status, ' ')) NOT IN ('new', 'payment_failed', 'paid', 'on_hold', 'shipped',
                                            'delivered', 'cancelled', 'refunded') AS fails
    FROM stg_orders
    UNION ALL
    SELECT 'amount_whole_cents', NOT regexp_matches(amount::VARCHAR, '0{16}$') FROM stg_orders
    UNION ALL
    SELECT 'ordered_before_loaded', ordered_at > loaded_at FROM stg_orders
    UNION ALL
    SELECT 'price_positive', coalesce(price, 0) <= 0 FROM products
    UNION ALL
    SELECT 'title_unique', count(*) OVER (PARTITION BY lower(trim(title, ' '))) > 1 FROM products
    UNION ALL
    SELECT 'product_fresh', fetched_at + INTERVAL 168 HOURS < max(fetched_at) OVER () FROM products
    UNION ALL
    SELECT 'change_complete',
           op != 'D'
               AND (customer_id IS NULL OR status IS NULL OR amount IS NULL OR ordered_at IS NULL)
    FROM order_changes
    UNION ALL
    SELECT 'change_order_known',
           order_id NOT IN (SELECT order_id FROM stg_orders)
               AND order_id NOT IN (SELECT order_id FROM order_changes WHERE op = 'I')
    FROM order_changes
),
tests AS (
    SELECT unnest(['status_accepted', 'amount_whole_cents', 'ordered_before_loaded',
                   'price_positive', 'title_unique', 'product_fresh',
                   'change_complete', 'change_order_known']) AS test_name
)
SELECT test_name,
       count(fails) AS checked_rows,
       count(*) FILTER (fails) AS failing_rows,
       failing_rows = 0 AS passed
FROM tests LEFT JOIN verdicts USING (test_name)
GROUP BY test_name

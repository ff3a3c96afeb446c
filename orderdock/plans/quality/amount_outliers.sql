WITH medians AS (
    SELECT customer_id, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM stg_orders
    GROUP BY customer_id
    HAVING count(*) >= 8
),
measured AS (
    SELECT *, abs(amount - median_amount) AS deviation
    FROM stg_orders JOIN medians USING (customer_id)
),
spreads AS (
    SELECT customer_id, list(deviation ORDER BY deviation)[(count(*) + 1) // 2] AS median_deviation
    FROM measured
    GROUP BY customer_id
)
SELECT order_id, customer_id, amount, median_amount, median_deviation
FROM measured JOIN spreads USING (customer_id)
WHERE median_deviation > 0 AND deviation > 10 * median_deviation

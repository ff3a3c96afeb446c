WITH dated AS (
    SELECT *, date_trunc('month', ordered_at AT TIME ZONE 'UTC')::DATE AS order_month
    FROM stg_orders
),
placed AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month FROM dated
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size
    FROM placed
    GROUP BY cohort_month
)
SELECT cohort_month,
       date_diff('month', cohort_month, order_month)::INT AS month_offset,
       count(DISTINCT customer_id) AS active_customers,
       count(*) AS order_count,
       sum(amount) AS amount,
       cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM placed JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month_offset, cohort_size

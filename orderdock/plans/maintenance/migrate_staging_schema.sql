SELECT order_id, customer_id,
       status AS order_status,
       round(amount, 2) AS amount,
       ordered_at, loaded_at,
       date_trunc('month', ordered_at AT TIME ZONE 'UTC')::DATE AS order_month,
       3 AS schema_version
FROM stg_orders

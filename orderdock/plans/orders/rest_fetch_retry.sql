WITH tries AS (
    SELECT *,
           coalesce(http_status BETWEEN 200 AND 299, false) AS fetched,
           row_number() OVER (PARTITION BY shop_id, run_day, page_no ORDER BY attempt_no) AS n
    FROM order_pages
    QUALIFY n <= 5
)
SELECT shop_id, run_day, page_no, fetched,
       n::INT AS attempts,
       (2 ** (n - 1) - 1)::INT AS backoff_s,
       http_status AS last_status,
       CASE WHEN fetched THEN strlen(body) END AS body_bytes
FROM tries
QUALIFY row_number() OVER (
    PARTITION BY shop_id, run_day, page_no ORDER BY fetched DESC, IF(fetched, n, -n)) = 1

WITH runs AS (
    SELECT shop_id, run_day,
           count(*) AS requests,
           count(DISTINCT page_no) AS pages,
           count(*) FILTER (http_status BETWEEN 200 AND 299) AS succeeded,
           count(*) FILTER (http_status = 429) AS throttled,
           count(*) FILTER (http_status BETWEEN 500 AND 599) AS server_errors,
           count(*) FILTER (http_status IS NULL) AS unanswered,
           list(elapsed_ms ORDER BY elapsed_ms)
               FILTER (http_status BETWEEN 200 AND 299 AND elapsed_ms IS NOT NULL) AS times
    FROM order_pages
    GROUP BY shop_id, run_day
)
SELECT * EXCLUDE (times),
       (requests - succeeded) / requests AS failure_rate,
       times[(len(times) * 50 + 99) // 100] AS p50_ms,
       times[(len(times) * 95 + 99) // 100] AS p95_ms
FROM runs

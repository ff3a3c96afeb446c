WITH sightings AS (
    SELECT DISTINCT order_id, lsn, epoch_us(committed_at) AS micros,
           lower(trim(status, ' ')) AS status
    FROM order_changes
    WHERE op != 'D' AND status IS NOT NULL
),
stretches AS (
    SELECT * FROM sightings
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY lsn)
),
steps AS (
    SELECT lag(status) OVER w AS from_status, status AS to_status,
           micros - lag(micros) OVER w AS wait
    FROM stretches
    WINDOW w AS (PARTITION BY order_id ORDER BY lsn)
),
pairs AS (
    SELECT from_status, to_status, count(*) AS transitions, list(wait ORDER BY wait) AS waits
    FROM steps
    WHERE from_status IS NOT NULL
    GROUP BY from_status, to_status
)
SELECT from_status, to_status, transitions,
       transitions / sum(transitions) OVER (PARTITION BY from_status) AS from_share,
       waits[(transitions * 50 + 99) // 100] / 1e6 AS p50_seconds,
       waits[(transitions * 90 + 99) // 100] / 1e6 AS p90_seconds
FROM pairs

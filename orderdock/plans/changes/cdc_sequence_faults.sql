WITH met AS (
    SELECT lsn, order_id, op,
           lag(lsn) OVER w AS previous_lsn,
           committed_at < lag(committed_at) OVER w AS backwards,
           coalesce(lag(op) OVER w != 'D', order_id IN (SELECT order_id FROM stg_orders)) AS present
    FROM (SELECT DISTINCT * FROM order_changes)
    WINDOW w AS (PARTITION BY order_id ORDER BY lsn)
),
faults AS (
    SELECT *, CASE WHEN op = 'I' AND present THEN 'insert_existing'
                   WHEN op = 'U' AND NOT present THEN 'update_missing'
                   WHEN op = 'D' AND NOT present THEN 'delete_missing'
                   WHEN op NOT IN ('I', 'U', 'D') THEN 'unknown_op' END AS fault
    FROM met
    UNION ALL
    SELECT *, 'clock_backwards' FROM met WHERE backwards
)
SELECT lsn, fault, order_id, previous_lsn FROM faults WHERE fault IS NOT NULL

WITH children AS (
    SELECT 'order_customer' AS test_name, o_custkey AS value FROM orders
    UNION ALL SELECT 'line_order', l_orderkey FROM lineitem
    UNION ALL SELECT 'line_part', l_partkey FROM lineitem
    UNION ALL SELECT 'customer_nation', c_nationkey FROM customer
    UNION ALL SELECT 'order_has_lines', o_orderkey FROM orders
),
parents AS (
    SELECT 'order_customer' AS test_name, c_custkey AS value FROM customer
    UNION SELECT 'line_order', o_orderkey FROM orders
    UNION SELECT 'line_part', p_partkey FROM part
    UNION SELECT 'customer_nation', n_nationkey FROM nation
    UNION SELECT 'order_has_lines', l_orderkey FROM lineitem
),
verdicts AS (
    SELECT c.test_name, c.value, c.value IS NOT NULL AND p.value IS NULL AS orphan
    FROM children c LEFT JOIN parents p ON c.test_name = p.test_name AND c.value = p.value
),
tests AS (
    SELECT unnest(['order_customer', 'line_order', 'line_part', 'customer_nation',
                   'order_has_lines']) AS test_name
)
SELECT test_name,
       count(orphan) AS child_rows,
       count(orphan) - count(value) AS null_keys,
       count(*) FILTER (orphan) AS orphan_rows,
       count(DISTINCT value) FILTER (orphan) AS orphan_keys,
       min(value) FILTER (orphan) AS least_orphan,
       orphan_rows = 0 AS passed
FROM tests LEFT JOIN verdicts USING (test_name)
GROUP BY test_name

WITH RECURSIVE owners AS (
    SELECT DISTINCT order_id, customer_id FROM order_changes WHERE op != 'D' AND customer_id != 1
),
links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other
    FROM owners a JOIN owners b ON a.order_id = b.order_id AND a.customer_id != b.customer_id
),
reach AS (
    SELECT customer_id, other FROM links
    UNION
    SELECT reach.customer_id, links.other FROM reach JOIN links ON reach.other = links.customer_id
)
SELECT customer_id,
       min(other) AS cluster_id,
       count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.customer_id = reach.customer_id) AS direct_links
FROM reach
GROUP BY customer_id

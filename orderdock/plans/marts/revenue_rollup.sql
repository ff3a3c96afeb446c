WITH located AS (
    SELECT coalesce(r_name, '(unknown)') AS region,
           IF(r_regionkey IS NULL, '(unknown)', n_name) AS nation,
           coalesce(strftime(o_orderdate, '%Y-%m'), '(unknown)') AS month,
           o_custkey,
           IF(isfinite(o_totalprice), o_totalprice, 0) AS price,
           unnest([0, 1, 2, 3]) AS depth
    FROM orders
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey
    LEFT JOIN region ON n_regionkey = r_regionkey
)
SELECT depth,
       IF(depth >= 1, region, '(all)') AS region_name,
       IF(depth >= 2, nation, '(all)') AS nation_name,
       IF(depth >= 3, month, '(all)') AS order_month,
       count(*) AS order_count,
       count(DISTINCT o_custkey) AS customers,
       sum(price) AS revenue
FROM located
GROUP BY ALL

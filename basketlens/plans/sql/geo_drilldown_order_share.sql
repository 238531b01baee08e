-- Orders per region, country, state and city with shares of all orders and of the parent.
WITH l AS (SELECT DISTINCT * FROM order_lines),
o AS (SELECT DISTINCT region, country, state, city, order_id, customer_id FROM l),
tot AS (SELECT count(*) AS n FROM (SELECT DISTINCT order_id, customer_id FROM l)),
r AS (SELECT region, count(DISTINCT (order_id, customer_id)) AS orders FROM o GROUP BY 1),
c AS (SELECT region, country, count(DISTINCT (order_id, customer_id)) AS orders FROM o GROUP BY 1, 2),
s AS (SELECT region, country, state, count(DISTINCT (order_id, customer_id)) AS orders FROM o GROUP BY 1, 2, 3),
ci AS (SELECT region, country, state, city, count(DISTINCT (order_id, customer_id)) AS orders FROM o GROUP BY 1, 2, 3, 4)
SELECT 'region' AS level, region, NULL::VARCHAR AS country, NULL::VARCHAR AS state, NULL::VARCHAR AS city, orders,
  orders * 100.0 / n AS share_of_all, orders * 100.0 / n AS share_of_parent FROM r, tot
UNION ALL
SELECT 'country', c.region, c.country, NULL, NULL, c.orders, c.orders * 100.0 / n, c.orders * 100.0 / r.orders FROM c JOIN r USING (region), tot
UNION ALL
SELECT 'state', s.region, s.country, s.state, NULL, s.orders, s.orders * 100.0 / n, s.orders * 100.0 / c.orders FROM s JOIN c USING (region, country), tot
UNION ALL
SELECT 'city', ci.region, ci.country, ci.state, ci.city, ci.orders, ci.orders * 100.0 / n, ci.orders * 100.0 / s.orders FROM ci JOIN s USING (region, country, state), tot

-- One location/ship-mode combination per customer: fewest orders, most units, smallest keys.
WITH l AS (SELECT DISTINCT * FROM order_lines),
act AS (SELECT customer_id, state, city, country, region, ship_mode, count(DISTINCT order_id) AS orders, sum(quantity) AS units, sum(sales) AS sales FROM l GROUP BY ALL)
SELECT customer_id, state, city, country, region, ship_mode FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY orders, units DESC, state, city, country, region, ship_mode) AS rn FROM act) WHERE rn = 1

-- Sub-categories bought in the same order.
WITH b AS (SELECT DISTINCT order_id, customer_id, sub_category FROM order_lines),
o AS (SELECT count(*) AS n FROM (SELECT DISTINCT order_id, customer_id FROM b)),
s AS (SELECT sub_category, count(*) AS c FROM b GROUP BY 1),
p AS (SELECT x.sub_category AS a, y.sub_category AS b, count(*) AS c FROM b x JOIN b y
  ON x.order_id = y.order_id AND x.customer_id = y.customer_id AND x.sub_category < y.sub_category GROUP BY 1, 2)
SELECT p.a AS sub_category_a, p.b AS sub_category_b, p.c AS pair_orders, p.c / o.n AS support,
  (p.c / o.n) / ((sa.c / o.n) * (sb.c / o.n)) AS lift
FROM p, o, s sa, s sb WHERE sa.sub_category = p.a AND sb.sub_category = p.b

-- One clean row per customer: most used name and segment, name variants, first and last order.
WITH l AS (SELECT DISTINCT * FROM order_lines),
nm AS (SELECT customer_id, v FROM (SELECT customer_id, v, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, v) AS rn FROM (SELECT customer_id, trim(customer_name) AS v, count(*) AS n FROM l WHERE customer_name IS NOT NULL GROUP BY 1, 2)) WHERE rn = 1),
sg AS (SELECT customer_id, v FROM (SELECT customer_id, v, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, v) AS rn FROM (SELECT customer_id, segment AS v, count(*) AS n FROM l WHERE TRUE GROUP BY 1, 2)) WHERE rn = 1),
a AS (SELECT customer_id, count(DISTINCT customer_name) AS name_variants, min(order_date) AS f, max(order_date) AS t FROM l GROUP BY 1)
SELECT a.customer_id, nm.v AS customer_name, a.name_variants, sg.v AS customer_segment, a.f AS first_order_date, a.t AS last_order_date
FROM a LEFT JOIN nm USING (customer_id) LEFT JOIN sg USING (customer_id)

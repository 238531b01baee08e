-- Share of orders with a line in the top unit-price quantile group (about 150 lines per group).
WITH l AS (SELECT DISTINCT * FROM order_lines),
p AS (SELECT customer_id, order_id, sales / quantity AS price FROM l WHERE quantity <> 0),
v AS (SELECT price AS v, count(*) AS c FROM p GROUP BY 1),
cum AS (SELECT v, sum(c) OVER (ORDER BY v) AS cum, sum(c) OVER () AS n FROM v),
gg AS (SELECT CAST(greatest(1, max(n) // 150) AS BIGINT) AS g, CAST(max(n) AS BIGINT) AS n FROM cum),
cuts AS (SELECT j, (SELECT min(v) FROM cum WHERE cum * gg.g >= j * gg.n) AS cut FROM gg, range(1, (SELECT g FROM gg)) t(j)),
th AS (SELECT max(cut) AS t FROM cuts WHERE cut < (SELECT max(price) FROM p)),
hi AS (SELECT count(*) AS h FROM (SELECT DISTINCT customer_id, order_id FROM p, th WHERE th.t IS NULL OR p.price > th.t)),
al AS (SELECT count(*) AS a FROM (SELECT DISTINCT customer_id, order_id FROM l))
SELECT h AS high_orders, a AS all_orders, h * 100.0 / a AS high_percentage, 100.0 - h * 100.0 / a AS remaining_percentage FROM hi, al

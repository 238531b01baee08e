-- Ten tie-aware revenue quantile groups of customers.
WITH l AS (SELECT DISTINCT * FROM order_lines),
r AS (SELECT customer_id, sum(sales) AS revenue FROM l GROUP BY 1),
q_v AS (SELECT revenue AS v, count(*) AS c FROM r WHERE revenue IS NOT NULL GROUP BY 1),
q_cum AS (SELECT v, sum(c) OVER (ORDER BY v) AS cum, sum(c) OVER () AS n FROM q_v),
q_cut AS (SELECT DISTINCT cut FROM (SELECT j, min(v) AS cut FROM q_cum, range(1, 10) t(j) WHERE cum * 10 >= j * n GROUP BY j)),
q_grp AS (SELECT v, CAST(1 + (SELECT count(*) FROM q_cut WHERE cut < v) AS INTEGER) AS grp FROM q_v)
SELECT customer_id, CAST(revenue AS DOUBLE) AS revenue, g.grp AS revenue_group FROM r JOIN q_grp g ON g.v = r.revenue

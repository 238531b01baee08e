-- Cohorts by first order year: active customers and their sales in each later year.
WITH l AS (SELECT DISTINCT * FROM order_lines),
cy AS (SELECT customer_id, year(order_date) AS year, sum(sales) AS s FROM l GROUP BY 1, 2),
co AS (SELECT customer_id, min(year) AS cohort FROM cy GROUP BY 1),
sz AS (SELECT cohort, count(*) AS cohort_size FROM co GROUP BY 1),
grid AS (SELECT cohort, cohort_size, y.year FROM sz, (SELECT DISTINCT year FROM range(2000, 2100) t(year)) y
  WHERE y.year >= cohort AND y.year <= (SELECT max(year) FROM cy)),
act AS (SELECT cohort, year, count(*) AS active, sum(s) AS s FROM cy JOIN co USING (customer_id) GROUP BY 1, 2)
SELECT CAST(g.cohort AS INTEGER) AS cohort, CAST(g.year AS INTEGER) AS year, g.cohort_size, coalesce(a.active, 0) AS active,
  coalesce(a.active, 0) * 100.0 / g.cohort_size AS retention_pct, coalesce(CAST(a.s AS DOUBLE), 0.0) AS sales
FROM grid g LEFT JOIN act a USING (cohort, year)

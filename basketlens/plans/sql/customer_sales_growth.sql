-- Growth of the last active year's sales against the previous active year.
WITH l AS (SELECT DISTINCT * FROM order_lines),
y AS (SELECT customer_id, year(order_date) AS yr, sum(sales) AS s FROM l GROUP BY 1, 2),
w AS (SELECT *, lag(s) OVER (PARTITION BY customer_id ORDER BY yr) AS p, max(yr) OVER (PARTITION BY customer_id) AS my FROM y)
SELECT customer_id, CAST(yr AS INTEGER) AS year,
  CASE WHEN p IS NULL OR p = 0 THEN NULL ELSE (CAST(s AS DOUBLE) / CAST(p AS DOUBLE) - 1.0) * 100.0 END AS growth_rate
FROM w WHERE yr = my

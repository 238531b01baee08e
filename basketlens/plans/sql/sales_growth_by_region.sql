-- Regional sales growth of each year against the calendar year before.
WITH l AS (SELECT DISTINCT * FROM order_lines),
y AS (SELECT region, year(order_date) AS year, sum(sales) AS s FROM l GROUP BY 1, 2),
g AS (SELECT DISTINCT region FROM l),
r AS (SELECT g.region, w.year,
  coalesce((SELECT CAST(s AS DOUBLE) FROM y WHERE y.region = g.region AND y.year = w.year), 0.0) AS sales,
  coalesce((SELECT CAST(s AS DOUBLE) FROM y WHERE y.region = g.region AND y.year = w.year - 1), 0.0) AS previous_sales
  FROM g, (VALUES (2022), (2023), (2024)) AS w(year))
SELECT region, CAST(year AS INTEGER) AS year, sales, previous_sales,
  CASE WHEN previous_sales = 0 THEN NULL ELSE (sales - previous_sales) * 100.0 / previous_sales END AS growth_pct FROM r

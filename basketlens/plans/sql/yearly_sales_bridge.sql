-- Parts of each year's change in sales, by looking every customer up in every year.
WITH l AS (SELECT DISTINCT * FROM order_lines),
y AS (SELECT customer_id, year(order_date) AS year, sum(coalesce(sales, 0)) AS s FROM l WHERE order_date IS NOT NULL GROUP BY 1, 2),
years AS (SELECT unnest(range(min(year) + 1, max(year) + 1)) AS year FROM y),
g AS (
  SELECT years.year, cur.s, prev.s AS p,
    (SELECT min(e.year) FROM y e WHERE e.customer_id IS NOT DISTINCT FROM c.customer_id) < years.year AS known
  FROM years CROSS JOIN (SELECT DISTINCT customer_id FROM y) c
  LEFT JOIN y cur ON cur.year = years.year AND cur.customer_id IS NOT DISTINCT FROM c.customer_id
  LEFT JOIN y prev ON prev.year = years.year - 1 AND prev.customer_id IS NOT DISTINCT FROM c.customer_id)
SELECT year, sum(coalesce(p, 0)) AS previous_sales,
  sum(CASE WHEN NOT known THEN coalesce(s, 0) ELSE 0 END) AS new_sales,
  sum(CASE WHEN known AND p IS NULL THEN coalesce(s, 0) ELSE 0 END) AS returning_sales,
  sum(CASE WHEN s > p THEN s - p ELSE 0 END) AS growth_sales,
  sum(CASE WHEN s < p THEN p - s ELSE 0 END) AS decline_sales,
  sum(CASE WHEN s IS NULL THEN coalesce(p, 0) ELSE 0 END) AS lost_sales,
  sum(coalesce(s, 0)) AS sales
FROM g GROUP BY 1

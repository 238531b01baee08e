-- Store customer lifetime value.
WITH l AS (SELECT DISTINCT * FROM order_lines),
ci AS (
  SELECT customer_id, count(DISTINCT order_id) AS transactions, CAST(sum(sales) AS DOUBLE) / count(DISTINCT order_id) AS aov,
    date_diff('day', min(order_date), max(order_date)) AS lifespan FROM l GROUP BY 1),
yo AS (SELECT customer_id, year(order_date) AS y, count(DISTINCT order_id) AS n FROM l GROUP BY 1, 2),
opy AS (SELECT customer_id, avg(n) AS opy FROM yo GROUP BY 1),
c AS (SELECT * FROM ci JOIN opy USING (customer_id))
SELECT avg(transactions) * avg(aov) AS cv, avg(lifespan) / 365.0 AS cls, avg(opy) AS avg_order_per_year,
  CAST(trunc(avg(transactions) * avg(aov) * (avg(lifespan) / 365.0) * avg(opy)) AS BIGINT) AS clv FROM c

-- Best category/sub-category by sales, labelled with the top category's share of spending.
WITH l AS (SELECT DISTINCT * FROM order_lines),
pairs AS (SELECT customer_id, category, sub_category, sum(sales) AS ps FROM l GROUP BY 1, 2, 3),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ps DESC, category, sub_category) AS rn FROM pairs) WHERE rn = 1),
cat AS (SELECT customer_id, category, sum(sales) AS cs FROM l GROUP BY 1, 2),
tot AS (SELECT customer_id, max(cs) AS top, sum(cs) AS total FROM cat GROUP BY 1)
SELECT b.customer_id,
  CAST(CAST(round_even(100.0 * CAST(top AS DOUBLE) / CAST(total AS DOUBLE), 0) AS BIGINT) AS VARCHAR) || '% ' || b.category AS sales_category,
  b.sub_category AS sales_sub_category
FROM best b JOIN tot USING (customer_id)

-- All pairs tied for most spending with the largest line's share of the pair's category.
WITH l AS (SELECT DISTINCT * FROM order_lines),
pairs AS (SELECT customer_id, category, sub_category, sum(sales) AS ps FROM l GROUP BY 1, 2, 3),
best AS (SELECT * FROM pairs p WHERE ps = (SELECT max(ps) FROM pairs q WHERE q.customer_id = p.customer_id)),
cat AS (SELECT customer_id, category, max(sales) AS ml, sum(sales) AS cs FROM l GROUP BY 1, 2)
SELECT b.customer_id, b.category, b.sub_category,
  CAST(CAST(round(100.0 * CAST(ml AS DOUBLE) / CAST(cs AS DOUBLE), 0) AS BIGINT) AS VARCHAR) || '%' AS percent_text
FROM best b JOIN cat USING (customer_id, category)

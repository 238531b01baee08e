-- Best-selling product name per country and its share of the country's sales.
WITH l AS (SELECT DISTINCT * FROM order_lines),
c AS (SELECT country, product_name, sum(sales) AS s FROM l GROUP BY 1, 2),
t AS (SELECT country, sum(s) AS cs FROM c GROUP BY 1),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY country ORDER BY s DESC, product_name) AS rn FROM c) WHERE rn = 1)
SELECT b.country, b.product_name, CAST(b.s AS DOUBLE) AS sales, CAST(b.s AS DOUBLE) * 100.0 / CAST(t.cs AS DOUBLE) AS share
FROM b JOIN t USING (country)

-- Share of promotional and regular shoppers within each segment.
WITH l AS (SELECT DISTINCT * FROM order_lines),
sg AS (SELECT customer_id, v FROM (SELECT customer_id, v, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, v) AS rn FROM (SELECT customer_id, segment AS v, count(*) AS n FROM l WHERE TRUE GROUP BY 1, 2)) WHERE rn = 1),
s AS (
  SELECT customer_id,
    sum(CASE WHEN discount > 0 THEN quantity ELSE 0 END) AS dq,
    sum(CASE WHEN discount = 0 THEN quantity ELSE 0 END) AS uq,
    sum(CASE WHEN discount > 0 THEN sales ELSE 0 END) AS ds,
    sum(CASE WHEN discount = 0 THEN sales ELSE 0 END) AS us
  FROM l GROUP BY 1),
st AS (SELECT *, CASE WHEN (dq > uq AND ds > us) OR ds >= 2 * us THEN 'promotional_shopper' ELSE 'Regular_shopper' END AS shopper_type FROM s),
j AS (SELECT sg.v AS customer_segment, shopper_type FROM st JOIN sg USING (customer_id))
SELECT customer_segment, shopper_type, count(*) AS customers,
  count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY customer_segment) AS share FROM j GROUP BY 1, 2

-- Sales of a month at its close and now, with the corrections ranked once for each of the two.
WITH l AS (
  SELECT *, row_number() OVER () AS k, CAST(date_trunc('month', order_date) + INTERVAL 1 MONTH + INTERVAL 7 DAY AS TIMESTAMP) AS close
  FROM (SELECT DISTINCT * FROM order_lines) WHERE order_date IS NOT NULL),
r AS (SELECT DISTINCT row_id, revised_at, revision_id, change, sales AS new FROM line_revisions),
j AS (SELECT l.k, l.close, r.* FROM l JOIN r USING (row_id)),
late AS (SELECT * FROM j WHERE CAST(revised_at AS TIMESTAMP) < close),
n AS (SELECT * FROM j WHERE change = 'update' QUALIFY row_number() OVER (PARTITION BY k ORDER BY revised_at DESC, revision_id DESC) = 1),
t AS (SELECT * FROM late WHERE change = 'update' QUALIFY row_number() OVER (PARTITION BY k ORDER BY revised_at DESC, revision_id DESC) = 1),
s AS (
  SELECT date_trunc('month', l.order_date)::DATE AS month, coalesce(CAST(l.loaded_at AS TIMESTAMP) < l.close, false) AS in_time,
    CASE WHEN in_time AND l.k NOT IN (SELECT k FROM late WHERE change = 'delete') THEN CASE WHEN t.k IS NULL THEN coalesce(l.sales, 0) ELSE coalesce(t.new, 0) END END AS reported,
    CASE WHEN l.k NOT IN (SELECT k FROM j WHERE change = 'delete') THEN CASE WHEN n.k IS NULL THEN coalesce(l.sales, 0) ELSE coalesce(n.new, 0) END END AS current
  FROM l LEFT JOIN n ON n.k = l.k LEFT JOIN t ON t.k = l.k)
SELECT month, coalesce(sum(reported), 0) AS reported_sales, coalesce(sum(CASE WHEN NOT in_time THEN current END), 0) AS late_sales,
  coalesce(sum(current - reported), 0) AS corrected_sales, coalesce(sum(CASE WHEN current IS NULL THEN reported END), 0) AS removed_sales,
  coalesce(sum(current), 0) AS current_sales
FROM s GROUP BY 1

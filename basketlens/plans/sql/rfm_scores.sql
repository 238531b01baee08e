-- RFM scores by tie-aware quantile groups (recency reversed) and the combined code.
WITH l AS (SELECT DISTINCT * FROM order_lines),
m AS (SELECT customer_id, date_diff('day', max(order_date), DATE '2025-01-31') AS recency_days,
  count(DISTINCT order_id) AS frequency, sum(sales) AS monetary FROM l GROUP BY 1),
r_v AS (SELECT recency_days AS v, count(*) AS c FROM m WHERE recency_days IS NOT NULL GROUP BY 1),
r_cum AS (SELECT v, sum(c) OVER (ORDER BY v) AS cum, sum(c) OVER () AS n FROM r_v),
r_cut AS (SELECT DISTINCT cut FROM (SELECT j, min(v) AS cut FROM r_cum, range(1, 5) t(j) WHERE cum * 5 >= j * n GROUP BY j)),
r_grp AS (SELECT v, CAST(1 + (SELECT count(*) FROM r_cut WHERE cut < v) AS INTEGER) AS grp FROM r_v),
f_v AS (SELECT frequency AS v, count(*) AS c FROM m WHERE frequency IS NOT NULL GROUP BY 1),
f_cum AS (SELECT v, sum(c) OVER (ORDER BY v) AS cum, sum(c) OVER () AS n FROM f_v),
f_cut AS (SELECT DISTINCT cut FROM (SELECT j, min(v) AS cut FROM f_cum, range(1, 5) t(j) WHERE cum * 5 >= j * n GROUP BY j)),
f_grp AS (SELECT v, CAST(1 + (SELECT count(*) FROM f_cut WHERE cut < v) AS INTEGER) AS grp FROM f_v),
mo_v AS (SELECT monetary AS v, count(*) AS c FROM m WHERE monetary IS NOT NULL GROUP BY 1),
mo_cum AS (SELECT v, sum(c) OVER (ORDER BY v) AS cum, sum(c) OVER () AS n FROM mo_v),
mo_cut AS (SELECT DISTINCT cut FROM (SELECT j, min(v) AS cut FROM mo_cum, range(1, 5) t(j) WHERE cum * 5 >= j * n GROUP BY j)),
mo_grp AS (SELECT v, CAST(1 + (SELECT count(*) FROM mo_cut WHERE cut < v) AS INTEGER) AS grp FROM mo_v),
sc AS (
  SELECT m.customer_id, m.recency_days, m.frequency, m.monetary,
    CAST((SELECT max(grp) FROM r_grp) + 1 - r.grp AS INTEGER) AS recency_score, f.grp AS frequency_score, mo.grp AS revenue_score
  FROM m JOIN r_grp r ON r.v = m.recency_days JOIN f_grp f ON f.v = m.frequency JOIN mo_grp mo ON mo.v = m.monetary)
SELECT customer_id, recency_days, frequency, CAST(monetary AS DOUBLE) AS monetary, recency_score, frequency_score, revenue_score,
  CAST(recency_score * 100 + frequency_score * 10 + revenue_score AS INTEGER) AS rfm_score
FROM sc

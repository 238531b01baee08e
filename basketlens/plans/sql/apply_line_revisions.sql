-- Current state of every line after applying its corrections in order.
WITH l AS (SELECT DISTINCT * FROM order_lines),
r AS (SELECT DISTINCT * FROM line_revisions WHERE row_id IN (SELECT row_id FROM l)),
ro AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY revised_at, revision_id) AS k FROM r),
del AS (SELECT row_id, min(k) AS dk FROM ro WHERE change = 'delete' GROUP BY 1),
live AS (SELECT ro.* FROM ro LEFT JOIN del USING (row_id) WHERE del.dk IS NULL OR ro.k < del.dk),
lu AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY k DESC) AS q FROM live WHERE change = 'update') WHERE q = 1),
lsd AS (SELECT * FROM (SELECT row_id, ship_date, row_number() OVER (PARTITION BY row_id ORDER BY k DESC) AS q FROM live WHERE change = 'update' AND ship_date IS NOT NULL) WHERE q = 1),
lsm AS (SELECT * FROM (SELECT row_id, ship_mode, row_number() OVER (PARTITION BY row_id ORDER BY k DESC) AS q FROM live WHERE change = 'update' AND ship_mode IS NOT NULL) WHERE q = 1),
lr AS (SELECT row_id, max(revised_at) AS last_revised_at FROM r GROUP BY 1),
cur AS (
  SELECT l.row_id, l.order_id, l.order_date, coalesce(lsd.ship_date, l.ship_date) AS ship_date, coalesce(lsm.ship_mode, l.ship_mode) AS ship_mode,
    l.customer_id, l.customer_name, l.segment, l.city, l.state, l.country, l.region, l.postal_code, l.product_id, l.category,
    l.sub_category, l.product_name,
    CASE WHEN lu.row_id IS NULL THEN l.sales ELSE lu.sales END AS sales,
    CASE WHEN lu.row_id IS NULL THEN l.quantity ELSE lu.quantity END AS quantity,
    CASE WHEN lu.row_id IS NULL THEN l.discount ELSE lu.discount END AS discount,
    CASE WHEN lu.row_id IS NULL THEN l.profit ELSE lu.profit END AS profit,
    l.loaded_at, lr.last_revised_at
  FROM l LEFT JOIN lu USING (row_id) LEFT JOIN lsd USING (row_id) LEFT JOIN lsm USING (row_id) LEFT JOIN lr USING (row_id)
  WHERE l.row_id NOT IN (SELECT row_id FROM del))
SELECT * FROM cur

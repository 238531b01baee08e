-- Unit-price range of the top price group (about 150 lines per group).
WITH p AS (SELECT sales / quantity AS price FROM (SELECT DISTINCT * FROM order_lines) WHERE quantity <> 0),
r AS (SELECT price, row_number() OVER (ORDER BY price) AS r, count(*) OVER () AS n, max(price) OVER () AS mx FROM p),
-- the price at rank ceil(j * n / g) is the j-th cut
cuts AS (SELECT r.price FROM r, range(1, (SELECT greatest(1, count(*) // 150) FROM p)) t(j)
  WHERE r.r = (j * n + greatest(1, n // 150) - 1) // greatest(1, n // 150) AND r.price < mx)
SELECT min(price) AS lowest_price, max(price) AS highest_price, count(*) AS lines
FROM p WHERE price > coalesce((SELECT max(price) FROM cuts), -1e30)

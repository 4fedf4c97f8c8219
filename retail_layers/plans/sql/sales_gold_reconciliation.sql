-- Each raw line with the receipts, branches and gold rows of its number; then sums by cause.
WITH r AS (
  SELECT n_id_vd_fil AS k, count(*) AS r, count(DISTINCT n_id_fil) AS b
  FROM receipts WHERE n_id_fil IS NOT NULL AND n_id_vd_fil IS NOT NULL GROUP BY 1),
g AS (
  SELECT s.n_id_vd_fil AS k, count(*) AS g
  FROM receipts s
  LEFT JOIN order_receipts l ON s.n_id_fil = l.n_id_fil AND s.n_id_vd_fil = l.n_id_vd_fil
  LEFT JOIN purchase_orders o ON l.n_id_pdd = o.n_id_pdd
  WHERE s.n_id_fil IS NOT NULL GROUP BY 1),
l AS (
  SELECT coalesce(n_vlr_vd * n_qtd, 0) AS v, coalesce(r, 0) AS r, coalesce(b, 0) AS b,
         CASE WHEN r IS NULL THEN 0 ELSE g END AS g
  FROM receipt_lines i LEFT JOIN r ON r.k = i.n_id_vd_fil LEFT JOIN g ON g.k = i.n_id_vd_fil),
c AS (
  SELECT 'lines' AS cause, 1 AS n, v FROM l
  UNION ALL SELECT 'no_receipt', CASE WHEN r = 0 THEN -1 ELSE 0 END, v FROM l
  UNION ALL SELECT 'shared_number', CASE WHEN r = 0 THEN 0 ELSE b - 1 END, v FROM l
  UNION ALL SELECT 'repeated_receipt', r - b, v FROM l
  UNION ALL SELECT 'several_orders', g - r, v FROM l
  UNION ALL SELECT 'gold', g, v FROM l)
SELECT cause, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(n * v) AS DECIMAL(38, 2)) AS revenue FROM c GROUP BY cause

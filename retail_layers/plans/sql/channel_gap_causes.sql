-- Causes behind the channel of gold sale headers (receipts times their links).
WITH h AS (
  SELECT s.n_id_fil, s.n_id_vd_fil,
         CASE WHEN k.n_id_pdd IS NULL AND k.n_id_fil IS NULL THEN 'no_link'
              WHEN o.n_id_pdd IS NULL THEN 'missing_order'
              WHEN o.v_cnl_orig_pdd IS NULL THEN 'null_channel' ELSE 'known' END AS cause
  FROM receipts s
  LEFT JOIN order_receipts k ON s.n_id_fil = k.n_id_fil AND s.n_id_vd_fil = k.n_id_vd_fil
  LEFT JOIN purchase_orders o ON k.n_id_pdd = o.n_id_pdd
  WHERE s.n_id_fil IS NOT NULL)
SELECT cause, count(*) AS n_headers,
       count(DISTINCT CASE WHEN n_id_vd_fil IS NOT NULL THEN (n_id_fil, n_id_vd_fil) END) AS n_receipts
FROM h GROUP BY cause

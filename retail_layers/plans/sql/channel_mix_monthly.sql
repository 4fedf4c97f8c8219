-- Receipts, lines and revenue per channel and month over gold sale lines.
WITH gold AS (
  SELECT s.n_id_fil AS branch_id, s.n_id_vd_fil AS receipt_id, s.d_dt_vd AS sale_date, i.n_id_it AS item_id,
         i.n_vlr_vd * i.n_qtd AS amount, coalesce(o.v_cnl_orig_pdd, 'N/I') AS channel
  FROM receipts s
  LEFT JOIN order_receipts k ON s.n_id_fil = k.n_id_fil AND s.n_id_vd_fil = k.n_id_vd_fil
  LEFT JOIN purchase_orders o ON k.n_id_pdd = o.n_id_pdd
  LEFT JOIN receipt_lines i ON s.n_id_vd_fil = i.n_id_vd_fil
  WHERE s.n_id_fil IS NOT NULL)
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, channel,
       count(DISTINCT CASE WHEN receipt_id IS NOT NULL THEN (branch_id, receipt_id) END) AS n_receipts,
       count(item_id) AS n_lines, CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 2)) AS revenue
FROM gold GROUP BY 1, 2

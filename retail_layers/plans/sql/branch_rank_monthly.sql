-- Branches ranked by monthly revenue over gold sale lines.
WITH gold AS (
  SELECT s.n_id_fil AS branch_id, s.d_dt_vd AS sale_date, i.n_vlr_vd * i.n_qtd AS amount
  FROM receipts s
  LEFT JOIN order_receipts k ON s.n_id_fil = k.n_id_fil AND s.n_id_vd_fil = k.n_id_vd_fil
  LEFT JOIN purchase_orders o ON k.n_id_pdd = o.n_id_pdd
  LEFT JOIN receipt_lines i ON s.n_id_vd_fil = i.n_id_vd_fil
  WHERE s.n_id_fil IS NOT NULL AND s.d_dt_vd IS NOT NULL),
m AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, branch_id,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 2)) AS revenue FROM gold GROUP BY 1, 2)
SELECT month, branch_id, revenue,
       CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS branch_rank,
       CASE WHEN sum(revenue) OVER (PARTITION BY month) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE) END AS revenue_share
FROM m

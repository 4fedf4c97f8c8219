-- The ten items with the highest revenue per month over gold sale lines.
WITH gold AS (
  SELECT s.d_dt_vd AS sale_date, i.n_id_it AS item_id, i.n_vlr_vd * i.n_qtd AS amount
  FROM receipts s
  LEFT JOIN order_receipts k ON s.n_id_fil = k.n_id_fil AND s.n_id_vd_fil = k.n_id_vd_fil
  LEFT JOIN purchase_orders o ON k.n_id_pdd = o.n_id_pdd
  LEFT JOIN receipt_lines i ON s.n_id_vd_fil = i.n_id_vd_fil
  WHERE s.n_id_fil IS NOT NULL AND s.d_dt_vd IS NOT NULL AND i.n_id_it IS NOT NULL),
m AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, item_id,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 2)) AS revenue, count(*) AS n_lines
      FROM gold GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, item_id ASC) AS INTEGER) AS item_rank FROM m)
SELECT month, item_rank, item_id, revenue, n_lines FROM r WHERE item_rank <= 10

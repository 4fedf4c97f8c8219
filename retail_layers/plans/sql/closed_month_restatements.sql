-- For every close, the latest receipt versions landed before it, counted and summed by sale month.
WITH landed AS (SELECT *, timezone('UTC', ts_ingest) AS landed_at FROM receipts
                WHERE n_id_fil IS NOT NULL AND n_id_vd_fil IS NOT NULL),
closes AS (SELECT unnest(generate_series(
             (SELECT least(date_trunc('month', min(landed_at)), date_trunc('month', min(d_dt_vd))) FROM landed)::TIMESTAMP,
             (SELECT date_trunc('month', max(timezone('UTC', ts_ingest))) FROM receipts)::TIMESTAMP,
             INTERVAL 1 MONTH))::DATE AS close_month),
known AS (
  SELECT c.close_month, r.*, row_number() OVER (PARTITION BY c.close_month, n_id_fil, n_id_vd_fil
           ORDER BY landed_at DESC, d_dt_vd DESC NULLS LAST, v_cli_cod DESC NULLS LAST) AS rn
  FROM closes c JOIN landed r ON r.landed_at < c.close_month + INTERVAL 1 MONTH),
totals AS (SELECT n_id_vd_fil, sum(n_vlr_vd * n_qtd) AS revenue FROM receipt_lines GROUP BY 1),
months AS (
  SELECT date_trunc('month', d_dt_vd)::DATE AS sale_month, close_month, count(*) AS n_receipts,
         coalesce(sum(revenue), 0) AS revenue
  FROM known k LEFT JOIN totals t ON t.n_id_vd_fil = k.n_id_vd_fil
  WHERE rn = 1 AND d_dt_vd IS NOT NULL AND date_trunc('month', d_dt_vd) <= close_month GROUP BY 1, 2)
SELECT *, revenue - lag(revenue) OVER (PARTITION BY sale_month ORDER BY close_month) AS restated FROM months

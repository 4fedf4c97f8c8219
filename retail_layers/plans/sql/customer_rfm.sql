-- Recency, frequency and monetary value per identified customer.
WITH latest AS (
  SELECT d_dt_vd AS sale_date, n_id_fil AS branch_id, n_id_vd_fil AS receipt_id, coalesce(v_cli_cod, 'N/I') AS customer_id
  FROM (SELECT *, row_number() OVER (PARTITION BY n_id_fil, n_id_vd_fil
          ORDER BY ts_ingest DESC NULLS LAST, d_dt_vd DESC NULLS LAST, v_cli_cod DESC NULLS LAST) AS rn
        FROM receipts WHERE n_id_fil IS NOT NULL AND n_id_vd_fil IS NOT NULL) t WHERE rn = 1),
purchases AS (
  SELECT l.*, CAST(coalesce((SELECT sum(i.n_vlr_vd * i.n_qtd) FROM receipt_lines i WHERE i.n_id_vd_fil = l.receipt_id), 0) AS DECIMAL(38, 2)) AS amount
  FROM latest l WHERE customer_id <> 'N/I' AND sale_date IS NOT NULL)
SELECT customer_id, CAST(DATE '2026-01-01' - max(sale_date) AS INTEGER) AS recency_days, count(*) AS frequency,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS monetary, min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM purchases GROUP BY customer_id

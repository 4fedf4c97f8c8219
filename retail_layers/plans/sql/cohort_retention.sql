-- Monthly retention of identified customers by first-purchase month.
WITH latest AS (
  SELECT d_dt_vd AS sale_date, n_id_fil AS branch_id, n_id_vd_fil AS receipt_id, coalesce(v_cli_cod, 'N/I') AS customer_id
  FROM (SELECT *, row_number() OVER (PARTITION BY n_id_fil, n_id_vd_fil
          ORDER BY ts_ingest DESC NULLS LAST, d_dt_vd DESC NULLS LAST, v_cli_cod DESC NULLS LAST) AS rn
        FROM receipts WHERE n_id_fil IS NOT NULL AND n_id_vd_fil IS NOT NULL) t WHERE rn = 1),
purchases AS (
  SELECT l.*, CAST(coalesce((SELECT sum(i.n_vlr_vd * i.n_qtd) FROM receipt_lines i WHERE i.n_id_vd_fil = l.receipt_id), 0) AS DECIMAL(38, 2)) AS amount
  FROM latest l WHERE customer_id <> 'N/I' AND sale_date IS NOT NULL)
, act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month FROM purchases),
coh AS (SELECT customer_id, min(month) AS cohort_month FROM act GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER) AS month_offset,
       count(*) AS n_customers, any_value(s.cohort_size) AS cohort_size
FROM act a JOIN coh c USING (customer_id) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2

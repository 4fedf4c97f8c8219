-- Latest receipts and their customers per customer age band.
WITH latest AS (
  SELECT d_dt_vd AS sale_date, n_id_fil AS branch_id, n_id_vd_fil AS receipt_id, coalesce(v_cli_cod, 'N/I') AS customer_id
  FROM (SELECT *, row_number() OVER (PARTITION BY n_id_fil, n_id_vd_fil
          ORDER BY ts_ingest DESC NULLS LAST, d_dt_vd DESC NULLS LAST, v_cli_cod DESC NULLS LAST) AS rn
        FROM receipts WHERE n_id_fil IS NOT NULL AND n_id_vd_fil IS NOT NULL) t WHERE rn = 1),
cust AS (
  SELECT v_id_cli AS customer_id, coalesce(v_sx_cli, 'N/I') AS sex, n_est_cvl AS marital_status,
         CAST(year(DATE '2025-04-01') - year(d_dt_nasc) AS INTEGER) AS age
  FROM (SELECT *, row_number() OVER (PARTITION BY v_id_cli
          ORDER BY ts_ingest DESC NULLS LAST, d_dt_nasc DESC NULLS LAST, v_sx_cli DESC NULLS LAST,
                   n_est_cvl DESC NULLS LAST) AS rn
        FROM shoppers WHERE v_id_cli IS NOT NULL) t WHERE rn = 1)
SELECT CASE WHEN c.age IS NULL THEN 'unknown' WHEN c.age < 25 THEN '<25' WHEN c.age < 35 THEN '25-34'
            WHEN c.age < 45 THEN '35-44' WHEN c.age < 55 THEN '45-54' WHEN c.age < 65 THEN '55-64' ELSE '65+' END AS age_band,
       count(*) AS n_receipts, count(DISTINCT l.customer_id) FILTER (WHERE l.customer_id <> 'N/I') AS n_customers
FROM latest l LEFT JOIN cust c ON l.customer_id = c.customer_id
GROUP BY 1

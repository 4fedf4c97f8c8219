-- Gold sale lines with the buyer's current profile.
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
, gold AS (
  SELECT s.n_id_fil AS branch_id, s.n_id_vd_fil AS receipt_id, s.d_dt_vd AS sale_date,
         i.n_id_it AS item_id, i.n_vlr_vd AS unit_price, i.n_qtd AS quantity,
         coalesce(s.v_cli_cod, 'N/I') AS customer_id, i.v_it_vd_conv AS discount_type,
         coalesce(o.v_cnl_orig_pdd, 'N/I') AS channel
  FROM receipts s
  LEFT JOIN order_receipts k ON s.n_id_fil = k.n_id_fil AND s.n_id_vd_fil = k.n_id_vd_fil
  LEFT JOIN purchase_orders o ON k.n_id_pdd = o.n_id_pdd
  LEFT JOIN receipt_lines i ON s.n_id_vd_fil = i.n_id_vd_fil
  WHERE s.n_id_fil IS NOT NULL)
SELECT g.*, c.sex, c.age, c.marital_status FROM gold g LEFT JOIN cust c ON g.customer_id = c.customer_id

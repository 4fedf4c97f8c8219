-- Every sale line once; its receipt where the number names only one.
WITH latest AS (
  SELECT n_id_fil, n_id_vd_fil, d_dt_vd, coalesce(v_cli_cod, 'N/I') AS customer_id,
         count(*) OVER (PARTITION BY n_id_vd_fil) AS n
  FROM (SELECT *, row_number() OVER (PARTITION BY n_id_fil, n_id_vd_fil
          ORDER BY ts_ingest DESC NULLS LAST, d_dt_vd DESC NULLS LAST, v_cli_cod DESC NULLS LAST) AS rn
        FROM receipts WHERE n_id_fil IS NOT NULL AND n_id_vd_fil IS NOT NULL) t WHERE rn = 1),
channels AS (
  SELECT k.n_id_fil, k.n_id_vd_fil, list_sort(list(DISTINCT upper(trim(o.v_cnl_orig_pdd)))) AS channels
  FROM order_receipts k JOIN purchase_orders o ON o.n_id_pdd = k.n_id_pdd
  WHERE trim(o.v_cnl_orig_pdd) <> '' GROUP BY ALL),
numbers AS (SELECT n_id_vd_fil, max(n) AS n FROM latest GROUP BY 1)
SELECT i.n_id_vd_fil AS receipt_id, i.n_id_it AS item_id, i.v_it_vd_conv AS discount_type, i.n_vlr_vd AS unit_price,
       i.n_qtd AS quantity, CASE WHEN m.n IS NULL THEN 'none' WHEN m.n = 1 THEN 'one' ELSE 'several' END AS receipt_match,
       r.n_id_fil AS branch_id, r.d_dt_vd AS sale_date, r.customer_id, coalesce(c.channels, []) AS channels
FROM receipt_lines i LEFT JOIN numbers m ON m.n_id_vd_fil = i.n_id_vd_fil
LEFT JOIN latest r ON r.n_id_vd_fil = i.n_id_vd_fil AND r.n = 1
LEFT JOIN channels c ON c.n_id_fil = r.n_id_fil AND c.n_id_vd_fil = r.n_id_vd_fil

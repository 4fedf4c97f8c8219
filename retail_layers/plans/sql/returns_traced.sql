-- Each returned item with the latest other purchase of the same customer that sold it.
WITH latest AS (
  SELECT n_id_fil AS branch_id, n_id_vd_fil AS receipt_id, d_dt_vd AS sale_date, v_cli_cod AS customer_id
  FROM (SELECT *, row_number() OVER (PARTITION BY n_id_fil, n_id_vd_fil
          ORDER BY ts_ingest DESC NULLS LAST, d_dt_vd DESC NULLS LAST, v_cli_cod DESC NULLS LAST) AS rn
        FROM receipts WHERE n_id_fil IS NOT NULL AND n_id_vd_fil IS NOT NULL) t
  WHERE rn = 1 AND coalesce(v_cli_cod, 'N/I') <> 'N/I' AND d_dt_vd IS NOT NULL),
bought AS (
  SELECT l.*, i.n_id_it AS item_id, coalesce(sum(i.n_qtd) FILTER (i.n_qtd > 0), 0)::BIGINT AS sold,
         coalesce(-sum(i.n_qtd) FILTER (i.n_qtd < 0), 0)::BIGINT AS returned
  FROM latest l JOIN receipt_lines i ON i.n_id_vd_fil = l.receipt_id
  WHERE i.n_id_it IS NOT NULL GROUP BY ALL),
matched AS (
  SELECT r.*, o.branch_id AS o_branch, o.receipt_id AS o_receipt, o.sale_date AS o_date, o.sold AS o_sold,
         row_number() OVER (PARTITION BY r.branch_id, r.receipt_id, r.item_id
           ORDER BY o.sale_date DESC, o.branch_id DESC, o.receipt_id DESC) AS rn
  FROM bought r LEFT JOIN bought o
    ON o.customer_id = r.customer_id AND o.item_id = r.item_id AND o.sold > 0 AND o.sale_date <= r.sale_date
   AND (o.branch_id, o.receipt_id) <> (r.branch_id, r.receipt_id)
  WHERE r.returned > 0)
SELECT branch_id, receipt_id, item_id, customer_id, sale_date, returned AS units_returned, o_branch AS origin_branch_id,
       o_receipt AS origin_receipt_id, o_date AS origin_date, o_sold AS units_bought,
       date_diff('day', o_date, sale_date)::INT AS days_since
FROM matched WHERE rn = 1

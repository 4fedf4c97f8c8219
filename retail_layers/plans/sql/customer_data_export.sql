-- Stored rows by the customer they concern; sales rows only where every receipt is the same customer's.
WITH r AS (
  SELECT *, CASE WHEN k NOT IN ('', 'unknown', 'n/i') THEN k END AS c
  FROM (SELECT *, lower(trim(v_cli_cod, E' \t\r\n')) AS k FROM receipts) t),
by_receipt AS (
  SELECT n_id_vd_fil, min(c) AS c FROM r GROUP BY 1 HAVING count(*) = count(c) AND count(DISTINCT c) = 1),
links AS (SELECT l.*, b.c FROM order_receipts l LEFT JOIN by_receipt b ON b.n_id_vd_fil = l.n_id_vd_fil),
by_order AS (
  SELECT n_id_pdd, min(c) AS c FROM links GROUP BY 1 HAVING count(*) = count(c) AND count(DISTINCT c) = 1),
found AS (
  SELECT lower(trim(v_id_cli, E' \t\r\n')) AS customer_id, 'shoppers' AS source,
         struct_pack(birth_date := d_dt_nasc, sex := v_sx_cli, marital_status := n_est_cvl, landed_at := ts_ingest) AS shoppers
  FROM shoppers
  UNION ALL BY NAME SELECT lower(trim(v_id_cli, E' \t\r\n')) AS customer_id, 'contact_consents' AS source,
         struct_pack(push := b_push, sms := b_sms, email := b_email, call := b_call) AS contact_consents
  FROM contact_consents
  UNION ALL BY NAME SELECT lower(trim(v_id_cli, E' \t\r\n')) AS customer_id, 'shopper_addresses' AS source,
         struct_pack(address_no := n_sq_end, city := v_lcl, state := v_uf) AS shopper_addresses
  FROM shopper_addresses
  UNION ALL BY NAME SELECT c AS customer_id, 'receipts' AS source,
         struct_pack(sale_date := d_dt_vd, branch_id := n_id_fil, receipt_id := n_id_vd_fil, landed_at := ts_ingest) AS receipts
  FROM r
  UNION ALL BY NAME SELECT c AS customer_id, 'receipt_lines' AS source,
         struct_pack(item_id := n_id_it, discount_type := v_it_vd_conv, unit_price := n_vlr_vd, quantity := n_qtd,
                     receipt_id := i.n_id_vd_fil) AS receipt_lines
  FROM receipt_lines i JOIN by_receipt b ON b.n_id_vd_fil = i.n_id_vd_fil
  UNION ALL BY NAME SELECT c AS customer_id, 'order_receipts' AS source,
         struct_pack(receipt_id := n_id_vd_fil, order_id := n_id_pdd, branch_id := n_id_fil) AS order_receipts
  FROM links
  UNION ALL BY NAME SELECT c AS customer_id, 'purchase_orders' AS source,
         struct_pack(channel := v_cnl_orig_pdd, order_id := o.n_id_pdd) AS purchase_orders
  FROM purchase_orders o JOIN by_order b ON b.n_id_pdd = o.n_id_pdd)
SELECT * FROM found WHERE customer_id NOT IN ('', 'unknown', 'n/i')

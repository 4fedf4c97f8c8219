-- Child rows with a null or dangling reference, per relation.
SELECT 'lines_to_receipts' AS relation, count(*) AS n_rows, count(*) FILTER (WHERE n_id_vd_fil IS NULL) AS n_null_key,
       count(*) FILTER (WHERE n_id_vd_fil IS NOT NULL AND NOT EXISTS (SELECT 1 FROM receipts r WHERE r.n_id_vd_fil = c.n_id_vd_fil)) AS n_orphans
FROM receipt_lines c
UNION ALL
SELECT 'links_to_receipts', count(*), count(*) FILTER (WHERE n_id_fil IS NULL OR n_id_vd_fil IS NULL),
       count(*) FILTER (WHERE n_id_fil IS NOT NULL AND n_id_vd_fil IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM receipts r WHERE r.n_id_fil = c.n_id_fil AND r.n_id_vd_fil = c.n_id_vd_fil))
FROM order_receipts c
UNION ALL
SELECT 'links_to_orders', count(*), count(*) FILTER (WHERE n_id_pdd IS NULL),
       count(*) FILTER (WHERE n_id_pdd IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchase_orders p WHERE p.n_id_pdd = c.n_id_pdd))
FROM order_receipts c
UNION ALL
SELECT 'receipts_to_shoppers', count(*), count(*) FILTER (WHERE v_cli_cod IS NULL),
       count(*) FILTER (WHERE v_cli_cod IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.v_id_cli = c.v_cli_cod))
FROM receipts c
UNION ALL
SELECT 'consents_to_shoppers', count(*), count(*) FILTER (WHERE v_id_cli IS NULL),
       count(*) FILTER (WHERE v_id_cli IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.v_id_cli = c.v_id_cli))
FROM contact_consents c
UNION ALL
SELECT 'addresses_to_shoppers', count(*), count(*) FILTER (WHERE v_id_cli IS NULL),
       count(*) FILTER (WHERE v_id_cli IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.v_id_cli = c.v_id_cli))
FROM shopper_addresses c

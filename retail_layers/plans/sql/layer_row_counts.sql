-- Row counts of every table of the raw, processed and gold layers.
SELECT 'raw' AS layer, 'shoppers' AS table_name, (SELECT count(*) FROM shoppers) AS n_rows
UNION ALL SELECT 'raw', 'contact_consents', (SELECT count(*) FROM contact_consents)
UNION ALL SELECT 'raw', 'shopper_addresses', (SELECT count(*) FROM shopper_addresses)
UNION ALL SELECT 'raw', 'receipts', (SELECT count(*) FROM receipts)
UNION ALL SELECT 'raw', 'receipt_lines', (SELECT count(*) FROM receipt_lines)
UNION ALL SELECT 'raw', 'order_receipts', (SELECT count(*) FROM order_receipts)
UNION ALL SELECT 'raw', 'purchase_orders', (SELECT count(*) FROM purchase_orders)
UNION ALL SELECT 'processed', 'customers', (SELECT count(*) FROM shoppers WHERE v_id_cli IS NOT NULL)
UNION ALL SELECT 'processed', 'consents', (SELECT count(*) FROM contact_consents WHERE v_id_cli IS NOT NULL)
UNION ALL SELECT 'processed', 'addresses', (SELECT count(*) FROM shopper_addresses)
UNION ALL SELECT 'processed', 'sales', (SELECT count(*) FROM receipts WHERE n_id_fil IS NOT NULL)
UNION ALL SELECT 'processed', 'orders', (SELECT count(*) FROM purchase_orders)
UNION ALL SELECT 'processed', 'sale_items', (SELECT count(*) FROM receipt_lines)
UNION ALL SELECT 'processed', 'order_links', (SELECT count(*) FROM order_receipts)
UNION ALL SELECT 'gold', 'customers_gold', (SELECT count(*) FROM shoppers c
    LEFT JOIN contact_consents o ON c.v_id_cli = o.v_id_cli
    LEFT JOIN shopper_addresses a ON c.v_id_cli = a.v_id_cli WHERE c.v_id_cli IS NOT NULL)
UNION ALL SELECT 'gold', 'sales_gold', (SELECT count(*) FROM receipts s
    LEFT JOIN order_receipts k ON s.n_id_fil = k.n_id_fil AND s.n_id_vd_fil = k.n_id_vd_fil
    LEFT JOIN purchase_orders o ON k.n_id_pdd = o.n_id_pdd
    LEFT JOIN receipt_lines i ON s.n_id_vd_fil = i.n_id_vd_fil WHERE s.n_id_fil IS NOT NULL)

-- Row counts of the stored processed sales tables.
SELECT 'sales' AS table_name, count(*) AS n_rows FROM receipts WHERE n_id_fil IS NOT NULL
UNION ALL SELECT 'sale_items', count(*) FROM receipt_lines
UNION ALL SELECT 'order_links', count(*) FROM order_receipts
UNION ALL SELECT 'orders', count(*) FROM purchase_orders

-- Total against distinct whole rows per raw table.
WITH t AS (
  SELECT 'shoppers' AS table_name, (SELECT count(*) FROM shoppers) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers)) AS n_distinct
  UNION ALL SELECT 'contact_consents', (SELECT count(*) FROM contact_consents), (SELECT count(*) FROM (SELECT DISTINCT * FROM contact_consents))
  UNION ALL SELECT 'shopper_addresses', (SELECT count(*) FROM shopper_addresses), (SELECT count(*) FROM (SELECT DISTINCT * FROM shopper_addresses))
  UNION ALL SELECT 'receipts', (SELECT count(*) FROM receipts), (SELECT count(*) FROM (SELECT DISTINCT * FROM receipts))
  UNION ALL SELECT 'receipt_lines', (SELECT count(*) FROM receipt_lines), (SELECT count(*) FROM (SELECT DISTINCT * FROM receipt_lines))
  UNION ALL SELECT 'order_receipts', (SELECT count(*) FROM order_receipts), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_receipts))
  UNION ALL SELECT 'purchase_orders', (SELECT count(*) FROM purchase_orders), (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_orders))
)
SELECT table_name, n_rows, n_distinct, n_rows > n_distinct AS has_duplicates FROM t

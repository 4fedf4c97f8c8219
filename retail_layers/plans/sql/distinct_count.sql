-- Distinct customer ids per id column, null counted as one value.
SELECT 'shoppers' AS table_name, 'v_id_cli' AS column_name, (SELECT count(*) FROM (SELECT DISTINCT v_id_cli FROM shoppers)) AS n_distinct
UNION ALL SELECT 'contact_consents', 'v_id_cli', (SELECT count(*) FROM (SELECT DISTINCT v_id_cli FROM contact_consents))
UNION ALL SELECT 'shopper_addresses', 'v_id_cli', (SELECT count(*) FROM (SELECT DISTINCT v_id_cli FROM shopper_addresses))
UNION ALL SELECT 'receipts', 'v_cli_cod', (SELECT count(*) FROM (SELECT DISTINCT v_cli_cod FROM receipts))

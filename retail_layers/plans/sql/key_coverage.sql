-- Distinct customer ids of each processed customer table.
SELECT 'customers' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT v_id_cli FROM shoppers WHERE v_id_cli IS NOT NULL)) AS n_keys
UNION ALL SELECT 'consents', (SELECT count(*) FROM (SELECT DISTINCT v_id_cli FROM contact_consents WHERE v_id_cli IS NOT NULL))
UNION ALL SELECT 'addresses', (SELECT count(*) FROM (SELECT DISTINCT v_id_cli FROM shopper_addresses))

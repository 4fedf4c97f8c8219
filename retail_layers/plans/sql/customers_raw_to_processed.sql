-- Row counts of the stored processed customer tables.
SELECT 'customers' AS table_name, count(*) AS n_rows FROM shoppers WHERE v_id_cli IS NOT NULL
UNION ALL SELECT 'consents', count(*) FROM contact_consents WHERE v_id_cli IS NOT NULL
UNION ALL SELECT 'addresses', count(*) FROM shopper_addresses

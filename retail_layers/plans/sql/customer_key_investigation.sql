-- Orphans, full matches and key coverage of the processed customer layer.
SELECT 'customers_without_consent' AS metric,
       (SELECT count(*) FROM shoppers c WHERE v_id_cli IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM contact_consents o WHERE o.v_id_cli = c.v_id_cli)) AS value
UNION ALL SELECT 'customers_without_address',
       (SELECT count(*) FROM shoppers c WHERE v_id_cli IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM shopper_addresses a WHERE a.v_id_cli = c.v_id_cli))
UNION ALL SELECT 'rows_matched_in_all',
       (SELECT count(*) FROM shoppers c JOIN contact_consents o ON c.v_id_cli = o.v_id_cli
          JOIN shopper_addresses a ON c.v_id_cli = a.v_id_cli)
UNION ALL SELECT 'keys_customers', (SELECT count(*) FROM (SELECT DISTINCT v_id_cli FROM shoppers WHERE v_id_cli IS NOT NULL))
UNION ALL SELECT 'keys_consents', (SELECT count(*) FROM (SELECT DISTINCT v_id_cli FROM contact_consents WHERE v_id_cli IS NOT NULL))
UNION ALL SELECT 'keys_addresses', (SELECT count(*) FROM (SELECT DISTINCT v_id_cli FROM shopper_addresses))

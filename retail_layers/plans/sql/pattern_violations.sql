-- Non-null customer ids off the 20-hex format, per id column.
SELECT 'shoppers' AS table_name, 'v_id_cli' AS column_name,
       count(*) FILTER (WHERE v_id_cli IS NOT NULL AND NOT regexp_matches(v_id_cli, '^[0-9a-fA-F]{20}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z')) AS n_violations FROM shoppers
UNION ALL SELECT 'contact_consents', 'v_id_cli',
       count(*) FILTER (WHERE v_id_cli IS NOT NULL AND NOT regexp_matches(v_id_cli, '^[0-9a-fA-F]{20}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z')) FROM contact_consents
UNION ALL SELECT 'shopper_addresses', 'v_id_cli',
       count(*) FILTER (WHERE v_id_cli IS NOT NULL AND NOT regexp_matches(v_id_cli, '^[0-9a-fA-F]{20}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z')) FROM shopper_addresses
UNION ALL SELECT 'receipts', 'v_cli_cod',
       count(*) FILTER (WHERE v_cli_cod IS NOT NULL AND NOT regexp_matches(v_cli_cod, '^[0-9a-fA-F]{20}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z')) FROM receipts

-- Rows the cleaners drop, counted per source and reason.
SELECT 'shoppers' AS table_name, 'null_v_id_cli' AS reason, count(*) FILTER (WHERE v_id_cli IS NULL) AS n_rows FROM shoppers
UNION ALL SELECT 'contact_consents', 'null_v_id_cli', count(*) FILTER (WHERE v_id_cli IS NULL) FROM contact_consents
UNION ALL SELECT 'receipts', 'null_n_id_fil', count(*) FILTER (WHERE n_id_fil IS NULL) FROM receipts

-- Consent and address ids counted by length in characters.
SELECT 'contact_consents' AS table_name, CAST(length(v_id_cli) AS INTEGER) AS value_length, count(*) AS n_rows
FROM contact_consents GROUP BY 2
UNION ALL
SELECT 'shopper_addresses', CAST(length(v_id_cli) AS INTEGER), count(*) FROM shopper_addresses GROUP BY 2

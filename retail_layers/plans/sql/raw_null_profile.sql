-- Type and null count of every column of every raw table.
SELECT 'shoppers' AS table_name, 'v_id_cli' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE v_id_cli IS NULL) AS n_null FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'd_dt_nasc' AS column_name, 'date' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE d_dt_nasc IS NULL) AS n_null FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'v_sx_cli' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE v_sx_cli IS NULL) AS n_null FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'n_est_cvl' AS column_name, 'int' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE n_est_cvl IS NULL) AS n_null FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'ts_ingest' AS column_name, 'timestamp' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE ts_ingest IS NULL) AS n_null FROM shoppers
UNION ALL
SELECT 'contact_consents' AS table_name, 'v_id_cli' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE v_id_cli IS NULL) AS n_null FROM contact_consents
UNION ALL
SELECT 'contact_consents' AS table_name, 'b_push' AS column_name, 'boolean' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE b_push IS NULL) AS n_null FROM contact_consents
UNION ALL
SELECT 'contact_consents' AS table_name, 'b_sms' AS column_name, 'boolean' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE b_sms IS NULL) AS n_null FROM contact_consents
UNION ALL
SELECT 'contact_consents' AS table_name, 'b_email' AS column_name, 'boolean' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE b_email IS NULL) AS n_null FROM contact_consents
UNION ALL
SELECT 'contact_consents' AS table_name, 'b_call' AS column_name, 'boolean' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE b_call IS NULL) AS n_null FROM contact_consents
UNION ALL
SELECT 'shopper_addresses' AS table_name, 'v_id_cli' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE v_id_cli IS NULL) AS n_null FROM shopper_addresses
UNION ALL
SELECT 'shopper_addresses' AS table_name, 'n_sq_end' AS column_name, 'int' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE n_sq_end IS NULL) AS n_null FROM shopper_addresses
UNION ALL
SELECT 'shopper_addresses' AS table_name, 'v_lcl' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE v_lcl IS NULL) AS n_null FROM shopper_addresses
UNION ALL
SELECT 'shopper_addresses' AS table_name, 'v_uf' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE v_uf IS NULL) AS n_null FROM shopper_addresses
UNION ALL
SELECT 'receipts' AS table_name, 'd_dt_vd' AS column_name, 'date' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE d_dt_vd IS NULL) AS n_null FROM receipts
UNION ALL
SELECT 'receipts' AS table_name, 'n_id_fil' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE n_id_fil IS NULL) AS n_null FROM receipts
UNION ALL
SELECT 'receipts' AS table_name, 'n_id_vd_fil' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE n_id_vd_fil IS NULL) AS n_null FROM receipts
UNION ALL
SELECT 'receipts' AS table_name, 'v_cli_cod' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE v_cli_cod IS NULL) AS n_null FROM receipts
UNION ALL
SELECT 'receipts' AS table_name, 'ts_ingest' AS column_name, 'timestamp' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE ts_ingest IS NULL) AS n_null FROM receipts
UNION ALL
SELECT 'receipt_lines' AS table_name, 'n_id_it' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE n_id_it IS NULL) AS n_null FROM receipt_lines
UNION ALL
SELECT 'receipt_lines' AS table_name, 'v_it_vd_conv' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE v_it_vd_conv IS NULL) AS n_null FROM receipt_lines
UNION ALL
SELECT 'receipt_lines' AS table_name, 'n_vlr_vd' AS column_name, 'decimal(18,2)' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE n_vlr_vd IS NULL) AS n_null FROM receipt_lines
UNION ALL
SELECT 'receipt_lines' AS table_name, 'n_qtd' AS column_name, 'int' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE n_qtd IS NULL) AS n_null FROM receipt_lines
UNION ALL
SELECT 'receipt_lines' AS table_name, 'n_id_vd_fil' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE n_id_vd_fil IS NULL) AS n_null FROM receipt_lines
UNION ALL
SELECT 'order_receipts' AS table_name, 'n_id_vd_fil' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE n_id_vd_fil IS NULL) AS n_null FROM order_receipts
UNION ALL
SELECT 'order_receipts' AS table_name, 'n_id_pdd' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE n_id_pdd IS NULL) AS n_null FROM order_receipts
UNION ALL
SELECT 'order_receipts' AS table_name, 'n_id_fil' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE n_id_fil IS NULL) AS n_null FROM order_receipts
UNION ALL
SELECT 'purchase_orders' AS table_name, 'v_cnl_orig_pdd' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE v_cnl_orig_pdd IS NULL) AS n_null FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'n_id_pdd' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE n_id_pdd IS NULL) AS n_null FROM purchase_orders

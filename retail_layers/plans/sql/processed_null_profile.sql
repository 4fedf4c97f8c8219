-- Null counts per column of the seven processed tables.
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE customer_id IS NULL) AS n_null FROM (SELECT v_id_cli AS customer_id, d_dt_nasc AS birth_date, coalesce(v_sx_cli, 'N/I') AS sex, n_est_cvl AS marital_status, year(DATE '2025-04-01') - year(d_dt_nasc) AS age FROM shoppers WHERE v_id_cli IS NOT NULL) AS t
UNION ALL
SELECT 'customers' AS table_name, 'birth_date' AS column_name, 'date' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE birth_date IS NULL) AS n_null FROM (SELECT v_id_cli AS customer_id, d_dt_nasc AS birth_date, coalesce(v_sx_cli, 'N/I') AS sex, n_est_cvl AS marital_status, year(DATE '2025-04-01') - year(d_dt_nasc) AS age FROM shoppers WHERE v_id_cli IS NOT NULL) AS t
UNION ALL
SELECT 'customers' AS table_name, 'sex' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE sex IS NULL) AS n_null FROM (SELECT v_id_cli AS customer_id, d_dt_nasc AS birth_date, coalesce(v_sx_cli, 'N/I') AS sex, n_est_cvl AS marital_status, year(DATE '2025-04-01') - year(d_dt_nasc) AS age FROM shoppers WHERE v_id_cli IS NOT NULL) AS t
UNION ALL
SELECT 'customers' AS table_name, 'marital_status' AS column_name, 'int' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE marital_status IS NULL) AS n_null FROM (SELECT v_id_cli AS customer_id, d_dt_nasc AS birth_date, coalesce(v_sx_cli, 'N/I') AS sex, n_est_cvl AS marital_status, year(DATE '2025-04-01') - year(d_dt_nasc) AS age FROM shoppers WHERE v_id_cli IS NOT NULL) AS t
UNION ALL
SELECT 'customers' AS table_name, 'age' AS column_name, 'int' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE age IS NULL) AS n_null FROM (SELECT v_id_cli AS customer_id, d_dt_nasc AS birth_date, coalesce(v_sx_cli, 'N/I') AS sex, n_est_cvl AS marital_status, year(DATE '2025-04-01') - year(d_dt_nasc) AS age FROM shoppers WHERE v_id_cli IS NOT NULL) AS t
UNION ALL
SELECT 'consents' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE customer_id IS NULL) AS n_null FROM (SELECT v_id_cli AS customer_id, coalesce(b_push, false) AS consent_push, coalesce(b_sms, false) AS consent_sms, coalesce(b_email, false) AS consent_email, coalesce(b_call, false) AS consent_call FROM contact_consents WHERE v_id_cli IS NOT NULL) AS t
UNION ALL
SELECT 'consents' AS table_name, 'consent_push' AS column_name, 'boolean' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE consent_push IS NULL) AS n_null FROM (SELECT v_id_cli AS customer_id, coalesce(b_push, false) AS consent_push, coalesce(b_sms, false) AS consent_sms, coalesce(b_email, false) AS consent_email, coalesce(b_call, false) AS consent_call FROM contact_consents WHERE v_id_cli IS NOT NULL) AS t
UNION ALL
SELECT 'consents' AS table_name, 'consent_sms' AS column_name, 'boolean' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE consent_sms IS NULL) AS n_null FROM (SELECT v_id_cli AS customer_id, coalesce(b_push, false) AS consent_push, coalesce(b_sms, false) AS consent_sms, coalesce(b_email, false) AS consent_email, coalesce(b_call, false) AS consent_call FROM contact_consents WHERE v_id_cli IS NOT NULL) AS t
UNION ALL
SELECT 'consents' AS table_name, 'consent_email' AS column_name, 'boolean' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE consent_email IS NULL) AS n_null FROM (SELECT v_id_cli AS customer_id, coalesce(b_push, false) AS consent_push, coalesce(b_sms, false) AS consent_sms, coalesce(b_email, false) AS consent_email, coalesce(b_call, false) AS consent_call FROM contact_consents WHERE v_id_cli IS NOT NULL) AS t
UNION ALL
SELECT 'consents' AS table_name, 'consent_call' AS column_name, 'boolean' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE consent_call IS NULL) AS n_null FROM (SELECT v_id_cli AS customer_id, coalesce(b_push, false) AS consent_push, coalesce(b_sms, false) AS consent_sms, coalesce(b_email, false) AS consent_email, coalesce(b_call, false) AS consent_call FROM contact_consents WHERE v_id_cli IS NOT NULL) AS t
UNION ALL
SELECT 'addresses' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE customer_id IS NULL) AS n_null FROM (SELECT v_id_cli AS customer_id, v_uf AS state, v_lcl AS city FROM shopper_addresses) AS t
UNION ALL
SELECT 'addresses' AS table_name, 'state' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE state IS NULL) AS n_null FROM (SELECT v_id_cli AS customer_id, v_uf AS state, v_lcl AS city FROM shopper_addresses) AS t
UNION ALL
SELECT 'addresses' AS table_name, 'city' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE city IS NULL) AS n_null FROM (SELECT v_id_cli AS customer_id, v_uf AS state, v_lcl AS city FROM shopper_addresses) AS t
UNION ALL
SELECT 'sales' AS table_name, 'sale_date' AS column_name, 'date' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE sale_date IS NULL) AS n_null FROM (SELECT d_dt_vd AS sale_date, n_id_fil AS branch_id, n_id_vd_fil AS receipt_id, coalesce(v_cli_cod, 'N/I') AS customer_id FROM receipts WHERE n_id_fil IS NOT NULL) AS t
UNION ALL
SELECT 'sales' AS table_name, 'branch_id' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE branch_id IS NULL) AS n_null FROM (SELECT d_dt_vd AS sale_date, n_id_fil AS branch_id, n_id_vd_fil AS receipt_id, coalesce(v_cli_cod, 'N/I') AS customer_id FROM receipts WHERE n_id_fil IS NOT NULL) AS t
UNION ALL
SELECT 'sales' AS table_name, 'receipt_id' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE receipt_id IS NULL) AS n_null FROM (SELECT d_dt_vd AS sale_date, n_id_fil AS branch_id, n_id_vd_fil AS receipt_id, coalesce(v_cli_cod, 'N/I') AS customer_id FROM receipts WHERE n_id_fil IS NOT NULL) AS t
UNION ALL
SELECT 'sales' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE customer_id IS NULL) AS n_null FROM (SELECT d_dt_vd AS sale_date, n_id_fil AS branch_id, n_id_vd_fil AS receipt_id, coalesce(v_cli_cod, 'N/I') AS customer_id FROM receipts WHERE n_id_fil IS NOT NULL) AS t
UNION ALL
SELECT 'orders' AS table_name, 'channel' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE channel IS NULL) AS n_null FROM (SELECT v_cnl_orig_pdd AS channel, n_id_pdd AS order_id FROM purchase_orders) AS t
UNION ALL
SELECT 'orders' AS table_name, 'order_id' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE order_id IS NULL) AS n_null FROM (SELECT v_cnl_orig_pdd AS channel, n_id_pdd AS order_id FROM purchase_orders) AS t
UNION ALL
SELECT 'sale_items' AS table_name, 'item_id' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE item_id IS NULL) AS n_null FROM (SELECT n_id_it AS item_id, v_it_vd_conv AS discount_type, n_vlr_vd AS unit_price, n_qtd AS quantity, n_id_vd_fil AS receipt_id FROM receipt_lines) AS t
UNION ALL
SELECT 'sale_items' AS table_name, 'discount_type' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE discount_type IS NULL) AS n_null FROM (SELECT n_id_it AS item_id, v_it_vd_conv AS discount_type, n_vlr_vd AS unit_price, n_qtd AS quantity, n_id_vd_fil AS receipt_id FROM receipt_lines) AS t
UNION ALL
SELECT 'sale_items' AS table_name, 'unit_price' AS column_name, 'decimal(18,2)' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE unit_price IS NULL) AS n_null FROM (SELECT n_id_it AS item_id, v_it_vd_conv AS discount_type, n_vlr_vd AS unit_price, n_qtd AS quantity, n_id_vd_fil AS receipt_id FROM receipt_lines) AS t
UNION ALL
SELECT 'sale_items' AS table_name, 'quantity' AS column_name, 'int' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE quantity IS NULL) AS n_null FROM (SELECT n_id_it AS item_id, v_it_vd_conv AS discount_type, n_vlr_vd AS unit_price, n_qtd AS quantity, n_id_vd_fil AS receipt_id FROM receipt_lines) AS t
UNION ALL
SELECT 'sale_items' AS table_name, 'receipt_id' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE receipt_id IS NULL) AS n_null FROM (SELECT n_id_it AS item_id, v_it_vd_conv AS discount_type, n_vlr_vd AS unit_price, n_qtd AS quantity, n_id_vd_fil AS receipt_id FROM receipt_lines) AS t
UNION ALL
SELECT 'order_links' AS table_name, 'receipt_id' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE receipt_id IS NULL) AS n_null FROM (SELECT n_id_vd_fil AS receipt_id, n_id_pdd AS order_id, n_id_fil AS branch_id FROM order_receipts) AS t
UNION ALL
SELECT 'order_links' AS table_name, 'order_id' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE order_id IS NULL) AS n_null FROM (SELECT n_id_vd_fil AS receipt_id, n_id_pdd AS order_id, n_id_fil AS branch_id FROM order_receipts) AS t
UNION ALL
SELECT 'order_links' AS table_name, 'branch_id' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE branch_id IS NULL) AS n_null FROM (SELECT n_id_vd_fil AS receipt_id, n_id_pdd AS order_id, n_id_fil AS branch_id FROM order_receipts) AS t

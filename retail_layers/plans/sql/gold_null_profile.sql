-- Type and null counts of both gold tables.
SELECT 'customers_gold' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE customer_id IS NULL) AS n_null FROM (SELECT c.v_id_cli AS customer_id,
       coalesce(CAST(c.d_dt_nasc AS VARCHAR), 'N/I') AS birth_date,
       coalesce(CAST(year(DATE '2025-04-01') - year(c.d_dt_nasc) AS VARCHAR), 'N/I') AS age,
       coalesce(c.v_sx_cli, 'N/I') AS sex, coalesce(a.v_uf, 'N/I') AS state, coalesce(a.v_lcl, 'N/I') AS city,
       coalesce(CAST(c.n_est_cvl AS VARCHAR), 'N/I') AS marital_status,
       coalesce(o.b_call, false) AS consent_call, coalesce(o.b_sms, false) AS consent_sms,
       coalesce(o.b_email, false) AS consent_email, coalesce(o.b_push, false) AS consent_push
FROM shoppers c
LEFT JOIN contact_consents o ON c.v_id_cli = o.v_id_cli
LEFT JOIN shopper_addresses a ON c.v_id_cli = a.v_id_cli
WHERE c.v_id_cli IS NOT NULL
) AS t
UNION ALL
SELECT 'customers_gold' AS table_name, 'birth_date' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE birth_date IS NULL) AS n_null FROM (SELECT c.v_id_cli AS customer_id,
       coalesce(CAST(c.d_dt_nasc AS VARCHAR), 'N/I') AS birth_date,
       coalesce(CAST(year(DATE '2025-04-01') - year(c.d_dt_nasc) AS VARCHAR), 'N/I') AS age,
       coalesce(c.v_sx_cli, 'N/I') AS sex, coalesce(a.v_uf, 'N/I') AS state, coalesce(a.v_lcl, 'N/I') AS city,
       coalesce(CAST(c.n_est_cvl AS VARCHAR), 'N/I') AS marital_status,
       coalesce(o.b_call, false) AS consent_call, coalesce(o.b_sms, false) AS consent_sms,
       coalesce(o.b_email, false) AS consent_email, coalesce(o.b_push, false) AS consent_push
FROM shoppers c
LEFT JOIN contact_consents o ON c.v_id_cli = o.v_id_cli
LEFT JOIN shopper_addresses a ON c.v_id_cli = a.v_id_cli
WHERE c.v_id_cli IS NOT NULL
) AS t
UNION ALL
SELECT 'customers_gold' AS table_name, 'age' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE age IS NULL) AS n_null FROM (SELECT c.v_id_cli AS customer_id,
       coalesce(CAST(c.d_dt_nasc AS VARCHAR), 'N/I') AS birth_date,
       coalesce(CAST(year(DATE '2025-04-01') - year(c.d_dt_nasc) AS VARCHAR), 'N/I') AS age,
       coalesce(c.v_sx_cli, 'N/I') AS sex, coalesce(a.v_uf, 'N/I') AS state, coalesce(a.v_lcl, 'N/I') AS city,
       coalesce(CAST(c.n_est_cvl AS VARCHAR), 'N/I') AS marital_status,
       coalesce(o.b_call, false) AS consent_call, coalesce(o.b_sms, false) AS consent_sms,
       coalesce(o.b_email, false) AS consent_email, coalesce(o.b_push, false) AS consent_push
FROM shoppers c
LEFT JOIN contact_consents o ON c.v_id_cli = o.v_id_cli
LEFT JOIN shopper_addresses a ON c.v_id_cli = a.v_id_cli
WHERE c.v_id_cli IS NOT NULL
) AS t
UNION ALL
SELECT 'customers_gold' AS table_name, 'sex' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE sex IS NULL) AS n_null FROM (SELECT c.v_id_cli AS customer_id,
       coalesce(CAST(c.d_dt_nasc AS VARCHAR), 'N/I') AS birth_date,
       coalesce(CAST(year(DATE '2025-04-01') - year(c.d_dt_nasc) AS VARCHAR), 'N/I') AS age,
       coalesce(c.v_sx_cli, 'N/I') AS sex, coalesce(a.v_uf, 'N/I') AS state, coalesce(a.v_lcl, 'N/I') AS city,
       coalesce(CAST(c.n_est_cvl AS VARCHAR), 'N/I') AS marital_status,
       coalesce(o.b_call, false) AS consent_call, coalesce(o.b_sms, false) AS consent_sms,
       coalesce(o.b_email, false) AS consent_email, coalesce(o.b_push, false) AS consent_push
FROM shoppers c
LEFT JOIN contact_consents o ON c.v_id_cli = o.v_id_cli
LEFT JOIN shopper_addresses a ON c.v_id_cli = a.v_id_cli
WHERE c.v_id_cli IS NOT NULL
) AS t
UNION ALL
SELECT 'customers_gold' AS table_name, 'state' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE state IS NULL) AS n_null FROM (SELECT c.v_id_cli AS customer_id,
       coalesce(CAST(c.d_dt_nasc AS VARCHAR), 'N/I') AS birth_date,
       coalesce(CAST(year(DATE '2025-04-01') - year(c.d_dt_nasc) AS VARCHAR), 'N/I') AS age,
       coalesce(c.v_sx_cli, 'N/I') AS sex, coalesce(a.v_uf, 'N/I') AS state, coalesce(a.v_lcl, 'N/I') AS city,
       coalesce(CAST(c.n_est_cvl AS VARCHAR), 'N/I') AS marital_status,
       coalesce(o.b_call, false) AS consent_call, coalesce(o.b_sms, false) AS consent_sms,
       coalesce(o.b_email, false) AS consent_email, coalesce(o.b_push, false) AS consent_push
FROM shoppers c
LEFT JOIN contact_consents o ON c.v_id_cli = o.v_id_cli
LEFT JOIN shopper_addresses a ON c.v_id_cli = a.v_id_cli
WHERE c.v_id_cli IS NOT NULL
) AS t
UNION ALL
SELECT 'customers_gold' AS table_name, 'city' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE city IS NULL) AS n_null FROM (SELECT c.v_id_cli AS customer_id,
       coalesce(CAST(c.d_dt_nasc AS VARCHAR), 'N/I') AS birth_date,
       coalesce(CAST(year(DATE '2025-04-01') - year(c.d_dt_nasc) AS VARCHAR), 'N/I') AS age,
       coalesce(c.v_sx_cli, 'N/I') AS sex, coalesce(a.v_uf, 'N/I') AS state, coalesce(a.v_lcl, 'N/I') AS city,
       coalesce(CAST(c.n_est_cvl AS VARCHAR), 'N/I') AS marital_status,
       coalesce(o.b_call, false) AS consent_call, coalesce(o.b_sms, false) AS consent_sms,
       coalesce(o.b_email, false) AS consent_email, coalesce(o.b_push, false) AS consent_push
FROM shoppers c
LEFT JOIN contact_consents o ON c.v_id_cli = o.v_id_cli
LEFT JOIN shopper_addresses a ON c.v_id_cli = a.v_id_cli
WHERE c.v_id_cli IS NOT NULL
) AS t
UNION ALL
SELECT 'customers_gold' AS table_name, 'marital_status' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE marital_status IS NULL) AS n_null FROM (SELECT c.v_id_cli AS customer_id,
       coalesce(CAST(c.d_dt_nasc AS VARCHAR), 'N/I') AS birth_date,
       coalesce(CAST(year(DATE '2025-04-01') - year(c.d_dt_nasc) AS VARCHAR), 'N/I') AS age,
       coalesce(c.v_sx_cli, 'N/I') AS sex, coalesce(a.v_uf, 'N/I') AS state, coalesce(a.v_lcl, 'N/I') AS city,
       coalesce(CAST(c.n_est_cvl AS VARCHAR), 'N/I') AS marital_status,
       coalesce(o.b_call, false) AS consent_call, coalesce(o.b_sms, false) AS consent_sms,
       coalesce(o.b_email, false) AS consent_email, coalesce(o.b_push, false) AS consent_push
FROM shoppers c
LEFT JOIN contact_consents o ON c.v_id_cli = o.v_id_cli
LEFT JOIN shopper_addresses a ON c.v_id_cli = a.v_id_cli
WHERE c.v_id_cli IS NOT NULL
) AS t
UNION ALL
SELECT 'customers_gold' AS table_name, 'consent_call' AS column_name, 'boolean' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE consent_call IS NULL) AS n_null FROM (SELECT c.v_id_cli AS customer_id,
       coalesce(CAST(c.d_dt_nasc AS VARCHAR), 'N/I') AS birth_date,
       coalesce(CAST(year(DATE '2025-04-01') - year(c.d_dt_nasc) AS VARCHAR), 'N/I') AS age,
       coalesce(c.v_sx_cli, 'N/I') AS sex, coalesce(a.v_uf, 'N/I') AS state, coalesce(a.v_lcl, 'N/I') AS city,
       coalesce(CAST(c.n_est_cvl AS VARCHAR), 'N/I') AS marital_status,
       coalesce(o.b_call, false) AS consent_call, coalesce(o.b_sms, false) AS consent_sms,
       coalesce(o.b_email, false) AS consent_email, coalesce(o.b_push, false) AS consent_push
FROM shoppers c
LEFT JOIN contact_consents o ON c.v_id_cli = o.v_id_cli
LEFT JOIN shopper_addresses a ON c.v_id_cli = a.v_id_cli
WHERE c.v_id_cli IS NOT NULL
) AS t
UNION ALL
SELECT 'customers_gold' AS table_name, 'consent_sms' AS column_name, 'boolean' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE consent_sms IS NULL) AS n_null FROM (SELECT c.v_id_cli AS customer_id,
       coalesce(CAST(c.d_dt_nasc AS VARCHAR), 'N/I') AS birth_date,
       coalesce(CAST(year(DATE '2025-04-01') - year(c.d_dt_nasc) AS VARCHAR), 'N/I') AS age,
       coalesce(c.v_sx_cli, 'N/I') AS sex, coalesce(a.v_uf, 'N/I') AS state, coalesce(a.v_lcl, 'N/I') AS city,
       coalesce(CAST(c.n_est_cvl AS VARCHAR), 'N/I') AS marital_status,
       coalesce(o.b_call, false) AS consent_call, coalesce(o.b_sms, false) AS consent_sms,
       coalesce(o.b_email, false) AS consent_email, coalesce(o.b_push, false) AS consent_push
FROM shoppers c
LEFT JOIN contact_consents o ON c.v_id_cli = o.v_id_cli
LEFT JOIN shopper_addresses a ON c.v_id_cli = a.v_id_cli
WHERE c.v_id_cli IS NOT NULL
) AS t
UNION ALL
SELECT 'customers_gold' AS table_name, 'consent_email' AS column_name, 'boolean' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE consent_email IS NULL) AS n_null FROM (SELECT c.v_id_cli AS customer_id,
       coalesce(CAST(c.d_dt_nasc AS VARCHAR), 'N/I') AS birth_date,
       coalesce(CAST(year(DATE '2025-04-01') - year(c.d_dt_nasc) AS VARCHAR), 'N/I') AS age,
       coalesce(c.v_sx_cli, 'N/I') AS sex, coalesce(a.v_uf, 'N/I') AS state, coalesce(a.v_lcl, 'N/I') AS city,
       coalesce(CAST(c.n_est_cvl AS VARCHAR), 'N/I') AS marital_status,
       coalesce(o.b_call, false) AS consent_call, coalesce(o.b_sms, false) AS consent_sms,
       coalesce(o.b_email, false) AS consent_email, coalesce(o.b_push, false) AS consent_push
FROM shoppers c
LEFT JOIN contact_consents o ON c.v_id_cli = o.v_id_cli
LEFT JOIN shopper_addresses a ON c.v_id_cli = a.v_id_cli
WHERE c.v_id_cli IS NOT NULL
) AS t
UNION ALL
SELECT 'customers_gold' AS table_name, 'consent_push' AS column_name, 'boolean' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE consent_push IS NULL) AS n_null FROM (SELECT c.v_id_cli AS customer_id,
       coalesce(CAST(c.d_dt_nasc AS VARCHAR), 'N/I') AS birth_date,
       coalesce(CAST(year(DATE '2025-04-01') - year(c.d_dt_nasc) AS VARCHAR), 'N/I') AS age,
       coalesce(c.v_sx_cli, 'N/I') AS sex, coalesce(a.v_uf, 'N/I') AS state, coalesce(a.v_lcl, 'N/I') AS city,
       coalesce(CAST(c.n_est_cvl AS VARCHAR), 'N/I') AS marital_status,
       coalesce(o.b_call, false) AS consent_call, coalesce(o.b_sms, false) AS consent_sms,
       coalesce(o.b_email, false) AS consent_email, coalesce(o.b_push, false) AS consent_push
FROM shoppers c
LEFT JOIN contact_consents o ON c.v_id_cli = o.v_id_cli
LEFT JOIN shopper_addresses a ON c.v_id_cli = a.v_id_cli
WHERE c.v_id_cli IS NOT NULL
) AS t
UNION ALL
SELECT 'sales_gold' AS table_name, 'branch_id' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE branch_id IS NULL) AS n_null FROM (SELECT s.n_id_fil AS branch_id, s.n_id_vd_fil AS receipt_id, s.d_dt_vd AS sale_date,
       i.n_id_it AS item_id, i.n_vlr_vd AS unit_price, i.n_qtd AS quantity,
       coalesce(s.v_cli_cod, 'N/I') AS customer_id, i.v_it_vd_conv AS discount_type,
       coalesce(o.v_cnl_orig_pdd, 'N/I') AS channel
FROM receipts s
LEFT JOIN order_receipts k ON s.n_id_fil = k.n_id_fil AND s.n_id_vd_fil = k.n_id_vd_fil
LEFT JOIN purchase_orders o ON k.n_id_pdd = o.n_id_pdd
LEFT JOIN receipt_lines i ON s.n_id_vd_fil = i.n_id_vd_fil
WHERE s.n_id_fil IS NOT NULL
) AS t
UNION ALL
SELECT 'sales_gold' AS table_name, 'receipt_id' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE receipt_id IS NULL) AS n_null FROM (SELECT s.n_id_fil AS branch_id, s.n_id_vd_fil AS receipt_id, s.d_dt_vd AS sale_date,
       i.n_id_it AS item_id, i.n_vlr_vd AS unit_price, i.n_qtd AS quantity,
       coalesce(s.v_cli_cod, 'N/I') AS customer_id, i.v_it_vd_conv AS discount_type,
       coalesce(o.v_cnl_orig_pdd, 'N/I') AS channel
FROM receipts s
LEFT JOIN order_receipts k ON s.n_id_fil = k.n_id_fil AND s.n_id_vd_fil = k.n_id_vd_fil
LEFT JOIN purchase_orders o ON k.n_id_pdd = o.n_id_pdd
LEFT JOIN receipt_lines i ON s.n_id_vd_fil = i.n_id_vd_fil
WHERE s.n_id_fil IS NOT NULL
) AS t
UNION ALL
SELECT 'sales_gold' AS table_name, 'sale_date' AS column_name, 'date' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE sale_date IS NULL) AS n_null FROM (SELECT s.n_id_fil AS branch_id, s.n_id_vd_fil AS receipt_id, s.d_dt_vd AS sale_date,
       i.n_id_it AS item_id, i.n_vlr_vd AS unit_price, i.n_qtd AS quantity,
       coalesce(s.v_cli_cod, 'N/I') AS customer_id, i.v_it_vd_conv AS discount_type,
       coalesce(o.v_cnl_orig_pdd, 'N/I') AS channel
FROM receipts s
LEFT JOIN order_receipts k ON s.n_id_fil = k.n_id_fil AND s.n_id_vd_fil = k.n_id_vd_fil
LEFT JOIN purchase_orders o ON k.n_id_pdd = o.n_id_pdd
LEFT JOIN receipt_lines i ON s.n_id_vd_fil = i.n_id_vd_fil
WHERE s.n_id_fil IS NOT NULL
) AS t
UNION ALL
SELECT 'sales_gold' AS table_name, 'item_id' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE item_id IS NULL) AS n_null FROM (SELECT s.n_id_fil AS branch_id, s.n_id_vd_fil AS receipt_id, s.d_dt_vd AS sale_date,
       i.n_id_it AS item_id, i.n_vlr_vd AS unit_price, i.n_qtd AS quantity,
       coalesce(s.v_cli_cod, 'N/I') AS customer_id, i.v_it_vd_conv AS discount_type,
       coalesce(o.v_cnl_orig_pdd, 'N/I') AS channel
FROM receipts s
LEFT JOIN order_receipts k ON s.n_id_fil = k.n_id_fil AND s.n_id_vd_fil = k.n_id_vd_fil
LEFT JOIN purchase_orders o ON k.n_id_pdd = o.n_id_pdd
LEFT JOIN receipt_lines i ON s.n_id_vd_fil = i.n_id_vd_fil
WHERE s.n_id_fil IS NOT NULL
) AS t
UNION ALL
SELECT 'sales_gold' AS table_name, 'unit_price' AS column_name, 'decimal(18,2)' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE unit_price IS NULL) AS n_null FROM (SELECT s.n_id_fil AS branch_id, s.n_id_vd_fil AS receipt_id, s.d_dt_vd AS sale_date,
       i.n_id_it AS item_id, i.n_vlr_vd AS unit_price, i.n_qtd AS quantity,
       coalesce(s.v_cli_cod, 'N/I') AS customer_id, i.v_it_vd_conv AS discount_type,
       coalesce(o.v_cnl_orig_pdd, 'N/I') AS channel
FROM receipts s
LEFT JOIN order_receipts k ON s.n_id_fil = k.n_id_fil AND s.n_id_vd_fil = k.n_id_vd_fil
LEFT JOIN purchase_orders o ON k.n_id_pdd = o.n_id_pdd
LEFT JOIN receipt_lines i ON s.n_id_vd_fil = i.n_id_vd_fil
WHERE s.n_id_fil IS NOT NULL
) AS t
UNION ALL
SELECT 'sales_gold' AS table_name, 'quantity' AS column_name, 'int' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE quantity IS NULL) AS n_null FROM (SELECT s.n_id_fil AS branch_id, s.n_id_vd_fil AS receipt_id, s.d_dt_vd AS sale_date,
       i.n_id_it AS item_id, i.n_vlr_vd AS unit_price, i.n_qtd AS quantity,
       coalesce(s.v_cli_cod, 'N/I') AS customer_id, i.v_it_vd_conv AS discount_type,
       coalesce(o.v_cnl_orig_pdd, 'N/I') AS channel
FROM receipts s
LEFT JOIN order_receipts k ON s.n_id_fil = k.n_id_fil AND s.n_id_vd_fil = k.n_id_vd_fil
LEFT JOIN purchase_orders o ON k.n_id_pdd = o.n_id_pdd
LEFT JOIN receipt_lines i ON s.n_id_vd_fil = i.n_id_vd_fil
WHERE s.n_id_fil IS NOT NULL
) AS t
UNION ALL
SELECT 'sales_gold' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE customer_id IS NULL) AS n_null FROM (SELECT s.n_id_fil AS branch_id, s.n_id_vd_fil AS receipt_id, s.d_dt_vd AS sale_date,
       i.n_id_it AS item_id, i.n_vlr_vd AS unit_price, i.n_qtd AS quantity,
       coalesce(s.v_cli_cod, 'N/I') AS customer_id, i.v_it_vd_conv AS discount_type,
       coalesce(o.v_cnl_orig_pdd, 'N/I') AS channel
FROM receipts s
LEFT JOIN order_receipts k ON s.n_id_fil = k.n_id_fil AND s.n_id_vd_fil = k.n_id_vd_fil
LEFT JOIN purchase_orders o ON k.n_id_pdd = o.n_id_pdd
LEFT JOIN receipt_lines i ON s.n_id_vd_fil = i.n_id_vd_fil
WHERE s.n_id_fil IS NOT NULL
) AS t
UNION ALL
SELECT 'sales_gold' AS table_name, 'discount_type' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE discount_type IS NULL) AS n_null FROM (SELECT s.n_id_fil AS branch_id, s.n_id_vd_fil AS receipt_id, s.d_dt_vd AS sale_date,
       i.n_id_it AS item_id, i.n_vlr_vd AS unit_price, i.n_qtd AS quantity,
       coalesce(s.v_cli_cod, 'N/I') AS customer_id, i.v_it_vd_conv AS discount_type,
       coalesce(o.v_cnl_orig_pdd, 'N/I') AS channel
FROM receipts s
LEFT JOIN order_receipts k ON s.n_id_fil = k.n_id_fil AND s.n_id_vd_fil = k.n_id_vd_fil
LEFT JOIN purchase_orders o ON k.n_id_pdd = o.n_id_pdd
LEFT JOIN receipt_lines i ON s.n_id_vd_fil = i.n_id_vd_fil
WHERE s.n_id_fil IS NOT NULL
) AS t
UNION ALL
SELECT 'sales_gold' AS table_name, 'channel' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) FILTER (WHERE channel IS NULL) AS n_null FROM (SELECT s.n_id_fil AS branch_id, s.n_id_vd_fil AS receipt_id, s.d_dt_vd AS sale_date,
       i.n_id_it AS item_id, i.n_vlr_vd AS unit_price, i.n_qtd AS quantity,
       coalesce(s.v_cli_cod, 'N/I') AS customer_id, i.v_it_vd_conv AS discount_type,
       coalesce(o.v_cnl_orig_pdd, 'N/I') AS channel
FROM receipts s
LEFT JOIN order_receipts k ON s.n_id_fil = k.n_id_fil AND s.n_id_vd_fil = k.n_id_vd_fil
LEFT JOIN purchase_orders o ON k.n_id_pdd = o.n_id_pdd
LEFT JOIN receipt_lines i ON s.n_id_vd_fil = i.n_id_vd_fil
WHERE s.n_id_fil IS NOT NULL
) AS t

-- Processed customers with no address row.
SELECT v_id_cli AS customer_id, d_dt_nasc AS birth_date, coalesce(v_sx_cli, 'N/I') AS sex,
       n_est_cvl AS marital_status, CAST(year(DATE '2025-04-01') - year(d_dt_nasc) AS INTEGER) AS age
FROM shoppers c
WHERE v_id_cli IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shopper_addresses a WHERE a.v_id_cli = c.v_id_cli)

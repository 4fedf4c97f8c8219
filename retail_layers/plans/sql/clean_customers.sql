-- Processed customers: null ids dropped, sex defaulted to N/I, age as of 2025-04-01.
SELECT v_id_cli AS customer_id, d_dt_nasc AS birth_date, coalesce(v_sx_cli, 'N/I') AS sex,
       n_est_cvl AS marital_status, CAST(year(DATE '2025-04-01') - year(d_dt_nasc) AS INTEGER) AS age
FROM shoppers WHERE v_id_cli IS NOT NULL

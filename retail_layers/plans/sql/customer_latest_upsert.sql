-- Latest landed version of every customer, cleaned.
SELECT v_id_cli AS customer_id, d_dt_nasc AS birth_date, coalesce(v_sx_cli, 'N/I') AS sex,
       n_est_cvl AS marital_status, CAST(year(DATE '2025-04-01') - year(d_dt_nasc) AS INTEGER) AS age,
       timezone('UTC', ts_ingest) AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY v_id_cli
        ORDER BY ts_ingest DESC NULLS LAST, d_dt_nasc DESC NULLS LAST, v_sx_cli DESC NULLS LAST,
                 n_est_cvl DESC NULLS LAST) AS rn
      FROM shoppers WHERE v_id_cli IS NOT NULL) t
WHERE rn = 1

-- Branch days whose receipt count is more than three deviations from the branch mean.
WITH latest AS (
  SELECT d_dt_vd AS sale_date, n_id_fil AS branch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY n_id_fil, n_id_vd_fil
          ORDER BY ts_ingest DESC NULLS LAST, d_dt_vd DESC NULLS LAST, v_cli_cod DESC NULLS LAST) AS rn
        FROM receipts WHERE n_id_fil IS NOT NULL AND n_id_vd_fil IS NOT NULL) t WHERE rn = 1),
daily AS (SELECT branch_id, sale_date, count(*) AS n_receipts FROM latest WHERE sale_date IS NOT NULL GROUP BY 1, 2),
stats AS (SELECT branch_id, avg(n_receipts) AS mu, stddev_pop(n_receipts) AS sd, count(*) AS n_days
          FROM daily GROUP BY branch_id HAVING count(*) >= 30 AND stddev_pop(n_receipts) > 0)
SELECT d.branch_id, d.sale_date, d.n_receipts, (d.n_receipts - s.mu) / s.sd AS z_score
FROM daily d JOIN stats s USING (branch_id)
WHERE abs((d.n_receipts - s.mu) / s.sd) > 3

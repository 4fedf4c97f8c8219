-- Receipts that landed more than once, and their distinct versions.
SELECT n_id_fil AS branch_id, n_id_vd_fil AS receipt_id, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT d_dt_vd, v_cli_cod FROM receipts r2
          WHERE r2.n_id_fil = r.n_id_fil AND r2.n_id_vd_fil = r.n_id_vd_fil)) AS n_versions,
       timezone('UTC', min(ts_ingest)) AS first_ingest, timezone('UTC', max(ts_ingest)) AS last_ingest
FROM receipts r WHERE n_id_fil IS NOT NULL AND n_id_vd_fil IS NOT NULL
GROUP BY n_id_fil, n_id_vd_fil HAVING count(*) >= 2

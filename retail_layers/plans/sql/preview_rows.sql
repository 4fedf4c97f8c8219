-- The first 20 raw receipts in a fixed order of all columns.
SELECT d_dt_vd, n_id_fil, n_id_vd_fil, v_cli_cod, timezone('UTC', ts_ingest) AS ts_ingest FROM receipts
ORDER BY d_dt_vd NULLS FIRST, n_id_fil NULLS FIRST, n_id_vd_fil NULLS FIRST, v_cli_cod NULLS FIRST, ts_ingest NULLS FIRST
LIMIT 20

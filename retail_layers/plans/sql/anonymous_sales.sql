-- Raw receipts without a customer.
SELECT d_dt_vd, n_id_fil, n_id_vd_fil, v_cli_cod, timezone('UTC', ts_ingest) AS ts_ingest FROM receipts WHERE v_cli_cod IS NULL

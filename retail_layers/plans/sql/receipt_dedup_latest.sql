-- Latest landed version of every receipt.
SELECT d_dt_vd AS sale_date, n_id_fil AS branch_id, n_id_vd_fil AS receipt_id,
       coalesce(v_cli_cod, 'N/I') AS customer_id, timezone('UTC', ts_ingest) AS ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY n_id_fil, n_id_vd_fil
        ORDER BY ts_ingest DESC NULLS LAST, d_dt_vd DESC NULLS LAST, v_cli_cod DESC NULLS LAST) AS rn
      FROM receipts WHERE n_id_fil IS NOT NULL AND n_id_vd_fil IS NOT NULL) t
WHERE rn = 1

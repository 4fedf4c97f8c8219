-- Landing span and newest sale of each timed raw table.
SELECT 'shoppers' AS table_name, count(*) AS n_rows, timezone('UTC', min(ts_ingest)) AS first_ingest, timezone('UTC', max(ts_ingest)) AS last_ingest,
       CAST(NULL AS DATE) AS last_sale_date FROM shoppers
UNION ALL
SELECT 'receipts', count(*), timezone('UTC', min(ts_ingest)), timezone('UTC', max(ts_ingest)), max(d_dt_vd) FROM receipts

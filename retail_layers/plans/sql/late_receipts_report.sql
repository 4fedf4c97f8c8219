-- Landing lag after the sale, per sale month and bucket.
WITH t AS (
  SELECT CAST(date_trunc('month', d_dt_vd) AS DATE) AS sale_month, d_dt_vd,
         CAST(CAST(timezone('UTC', ts_ingest) AS DATE) - d_dt_vd AS INTEGER) AS lag_days
  FROM receipts)
SELECT sale_month,
       CASE WHEN d_dt_vd IS NULL THEN 'unknown' WHEN lag_days <= 1 THEN 'on_time' WHEN lag_days <= 7 THEN '2_to_7'
            WHEN lag_days <= 30 THEN '8_to_30' ELSE 'over_30' END AS bucket,
       count(*) AS n_rows, max(lag_days) AS max_lag_days
FROM t GROUP BY 1, 2

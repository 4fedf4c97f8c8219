-- What each month's landed receipts changed in the table of latest versions.
WITH r AS (SELECT *, date_trunc('month', timezone('UTC', ts_ingest))::DATE AS load_month FROM receipts),
months AS (SELECT load_month, count(*) AS n_landed, count(*) FILTER (n_id_fil IS NULL OR n_id_vd_fil IS NULL) AS n_rejected
           FROM r GROUP BY 1),
latest AS (
  SELECT load_month, n_id_fil, n_id_vd_fil, d_dt_vd, coalesce(v_cli_cod, 'N/I') AS customer_id
  FROM (SELECT *, row_number() OVER (PARTITION BY load_month, n_id_fil, n_id_vd_fil
          ORDER BY ts_ingest DESC, d_dt_vd DESC NULLS LAST, v_cli_cod DESC NULLS LAST) AS rn
        FROM r WHERE n_id_fil IS NOT NULL AND n_id_vd_fil IS NOT NULL) t WHERE rn = 1),
loads AS (
  SELECT *, row_number() OVER w AS nth, lag(d_dt_vd) OVER w AS old_date, lag(customer_id) OVER w AS old_customer
  FROM latest WINDOW w AS (PARTITION BY n_id_fil, n_id_vd_fil ORDER BY load_month)),
counts AS (
  SELECT load_month, count(*) FILTER (nth = 1) AS n_inserted,
         count(*) FILTER (nth > 1 AND (d_dt_vd, customer_id) IS DISTINCT FROM (old_date, old_customer)) AS n_changed,
         count(*) FILTER (nth > 1 AND (d_dt_vd, customer_id) IS NOT DISTINCT FROM (old_date, old_customer)) AS n_unchanged
  FROM loads GROUP BY 1)
SELECT m.load_month, n_landed, n_rejected, coalesce(n_inserted, 0), coalesce(n_changed, 0), coalesce(n_unchanged, 0),
       coalesce(sum(n_inserted) OVER (ORDER BY m.load_month), 0)::BIGINT AS n_stored
FROM months m LEFT JOIN counts c USING (load_month)

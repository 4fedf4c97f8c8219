-- One row per customer id, compared without case and outer white space.
WITH latest AS (
  SELECT d_dt_vd, lower(trim(coalesce(v_cli_cod, 'N/I'), E' \t\r\n')) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY n_id_fil, n_id_vd_fil
          ORDER BY ts_ingest DESC NULLS LAST, d_dt_vd DESC NULLS LAST, v_cli_cod DESC NULLS LAST) AS rn
        FROM receipts WHERE n_id_fil IS NOT NULL AND n_id_vd_fil IS NOT NULL) t WHERE rn = 1),
who AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY ts_ingest DESC, d_dt_nasc DESC NULLS LAST,
                                 v_sx_cli DESC NULLS LAST, n_est_cvl DESC NULLS LAST) AS rn
  FROM (SELECT *, lower(trim(v_id_cli, E' \t\r\n')) AS k FROM shoppers) s WHERE k NOT IN ('', 'unknown')),
home AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY n_sq_end NULLS LAST, v_uf NULLS LAST, v_lcl NULLS LAST) AS rn
  FROM (SELECT *, lower(trim(v_id_cli, E' \t\r\n')) AS k FROM shopper_addresses) a),
agreed AS (
  SELECT lower(trim(v_id_cli, E' \t\r\n')) AS k, bool_and(b_push) AS p, bool_and(b_sms) AS s, bool_and(b_email) AS e,
         bool_and(b_call) AS c
  FROM contact_consents GROUP BY 1),
bought AS (SELECT k, count(*) AS n, max(d_dt_vd) AS last_sale FROM latest GROUP BY k)
SELECT w.k AS customer_id, w.d_dt_nasc AS birth_date, w.v_sx_cli AS sex, w.n_est_cvl AS marital_status, h.v_uf AS state,
       h.v_lcl AS city, coalesce(p, false), coalesce(s, false), coalesce(e, false), coalesce(c, false), coalesce(n, 0),
       last_sale
FROM who w LEFT JOIN home h ON h.k = w.k AND h.rn = 1 LEFT JOIN agreed g ON g.k = w.k LEFT JOIN bought b ON b.k = w.k
WHERE w.rn = 1

-- Versions of each customer's attributes with validity intervals.
WITH obs AS (
  SELECT DISTINCT v_id_cli AS customer_id, d_dt_nasc AS birth_date, v_sx_cli AS sex, n_est_cvl AS marital_status,
         ts_ingest AS valid_from
  FROM shoppers WHERE v_id_cli IS NOT NULL),
seq AS (
  SELECT *, row_number() OVER w AS rn,
         lag(birth_date) OVER w AS p_birth, lag(sex) OVER w AS p_sex, lag(marital_status) OVER w AS p_ms
  FROM obs
  WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST, birth_date NULLS FIRST, sex NULLS FIRST,
                                                 marital_status NULLS FIRST)),
kept AS (
  SELECT * FROM seq
  WHERE rn = 1 OR p_birth IS DISTINCT FROM birth_date OR p_sex IS DISTINCT FROM sex OR p_ms IS DISTINCT FROM marital_status)
SELECT customer_id, birth_date, sex, marital_status, timezone('UTC', valid_from) AS valid_from,
       timezone('UTC', lead(valid_from) OVER w) AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM kept
WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST, birth_date NULLS FIRST, sex NULLS FIRST,
                                            marital_status NULLS FIRST)

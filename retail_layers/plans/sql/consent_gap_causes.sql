-- Why each processed customer's consent flag reads as it does in gold, per channel.
WITH c AS (SELECT DISTINCT v_id_cli AS customer_id FROM shoppers WHERE v_id_cli IS NOT NULL),
o AS (SELECT v_id_cli AS customer_id,
             bool_or(b_push) AS push_any, count(b_push) AS push_n, bool_or(b_sms) AS sms_any, count(b_sms) AS sms_n,
             bool_or(b_email) AS email_any, count(b_email) AS email_n, bool_or(b_call) AS call_any, count(b_call) AS call_n
      FROM contact_consents WHERE v_id_cli IS NOT NULL GROUP BY 1),
j AS (SELECT c.customer_id, o.customer_id IS NOT NULL AS has_row, o.* EXCLUDE (customer_id) FROM c LEFT JOIN o USING (customer_id)),
x AS (
  SELECT 'push' AS channel, CASE WHEN NOT has_row THEN 'no_consent_row' WHEN push_any THEN 'granted' WHEN push_n > 0 THEN 'refused' ELSE 'null_flag' END AS cause FROM j
  UNION ALL SELECT 'sms', CASE WHEN NOT has_row THEN 'no_consent_row' WHEN sms_any THEN 'granted' WHEN sms_n > 0 THEN 'refused' ELSE 'null_flag' END FROM j
  UNION ALL SELECT 'email', CASE WHEN NOT has_row THEN 'no_consent_row' WHEN email_any THEN 'granted' WHEN email_n > 0 THEN 'refused' ELSE 'null_flag' END FROM j
  UNION ALL SELECT 'call', CASE WHEN NOT has_row THEN 'no_consent_row' WHEN call_any THEN 'granted' WHEN call_n > 0 THEN 'refused' ELSE 'null_flag' END FROM j)
SELECT channel, cause, count(*) AS n_customers FROM x GROUP BY 1, 2

-- Customers per gold state who may be contacted on each channel.
WITH gold AS (
  SELECT c.v_id_cli AS customer_id, coalesce(a.v_uf, 'N/I') AS state,
         coalesce(o.b_call, false) AS consent_call, coalesce(o.b_sms, false) AS consent_sms,
         coalesce(o.b_email, false) AS consent_email, coalesce(o.b_push, false) AS consent_push
  FROM shoppers c
  LEFT JOIN contact_consents o ON c.v_id_cli = o.v_id_cli
  LEFT JOIN shopper_addresses a ON c.v_id_cli = a.v_id_cli
  WHERE c.v_id_cli IS NOT NULL)
SELECT state, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT customer_id) FILTER (WHERE consent_email) AS n_email,
       count(DISTINCT customer_id) FILTER (WHERE consent_sms) AS n_sms,
       count(DISTINCT customer_id) FILTER (WHERE consent_push) AS n_push,
       count(DISTINCT customer_id) FILTER (WHERE consent_call) AS n_call
FROM gold GROUP BY state

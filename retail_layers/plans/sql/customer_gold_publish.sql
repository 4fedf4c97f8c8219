-- Published customer gold: equal to the lazily composed customer gold.
SELECT c.v_id_cli AS customer_id,
       coalesce(CAST(c.d_dt_nasc AS VARCHAR), 'N/I') AS birth_date,
       coalesce(CAST(year(DATE '2025-04-01') - year(c.d_dt_nasc) AS VARCHAR), 'N/I') AS age,
       coalesce(c.v_sx_cli, 'N/I') AS sex, coalesce(a.v_uf, 'N/I') AS state, coalesce(a.v_lcl, 'N/I') AS city,
       coalesce(CAST(c.n_est_cvl AS VARCHAR), 'N/I') AS marital_status,
       coalesce(o.b_call, false) AS consent_call, coalesce(o.b_sms, false) AS consent_sms,
       coalesce(o.b_email, false) AS consent_email, coalesce(o.b_push, false) AS consent_push
FROM shoppers c
LEFT JOIN contact_consents o ON c.v_id_cli = o.v_id_cli
LEFT JOIN shopper_addresses a ON c.v_id_cli = a.v_id_cli
WHERE c.v_id_cli IS NOT NULL

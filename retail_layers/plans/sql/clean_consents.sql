-- Processed consents: null ids dropped, missing flags read as refusal.
SELECT v_id_cli AS customer_id, coalesce(b_push, false) AS consent_push, coalesce(b_sms, false) AS consent_sms,
       coalesce(b_email, false) AS consent_email, coalesce(b_call, false) AS consent_call
FROM contact_consents WHERE v_id_cli IS NOT NULL

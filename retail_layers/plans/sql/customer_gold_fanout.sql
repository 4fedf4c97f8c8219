-- Customer ids whose gold rows outnumber their customer rows.
WITH c AS (SELECT v_id_cli AS id, count(*) AS n FROM shoppers WHERE v_id_cli IS NOT NULL GROUP BY 1),
o AS (SELECT v_id_cli AS id, count(*) AS n FROM contact_consents WHERE v_id_cli IS NOT NULL GROUP BY 1),
a AS (SELECT v_id_cli AS id, count(*) AS n FROM shopper_addresses WHERE v_id_cli IS NOT NULL GROUP BY 1)
SELECT c.id AS customer_id, c.n AS n_customer_rows, coalesce(o.n, 0) AS n_consent_rows, coalesce(a.n, 0) AS n_address_rows,
       c.n * greatest(coalesce(o.n, 0), 1) * greatest(coalesce(a.n, 0), 1) AS n_gold_rows
FROM c LEFT JOIN o ON c.id = o.id LEFT JOIN a ON c.id = a.id
WHERE c.n * greatest(coalesce(o.n, 0), 1) * greatest(coalesce(a.n, 0), 1) > c.n

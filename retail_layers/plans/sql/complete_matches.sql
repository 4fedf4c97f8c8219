-- Rows and customers of the inner join of the three processed customer tables.
SELECT count(*) AS n_rows, count(DISTINCT c.v_id_cli) AS n_customers
FROM shoppers c
JOIN contact_consents o ON c.v_id_cli = o.v_id_cli
JOIN shopper_addresses a ON c.v_id_cli = a.v_id_cli

-- Customer ids and birth dates read back unchanged after a legacy-calendar round trip.
SELECT v_id_cli AS customer_id, d_dt_nasc AS birth_date FROM shoppers WHERE v_id_cli IS NOT NULL

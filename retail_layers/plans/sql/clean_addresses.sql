-- Processed addresses: renamed, nothing dropped.
SELECT v_id_cli AS customer_id, v_uf AS state, v_lcl AS city FROM shopper_addresses

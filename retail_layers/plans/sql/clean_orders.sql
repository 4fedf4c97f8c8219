-- Processed orders: renamed only.
SELECT v_cnl_orig_pdd AS channel, n_id_pdd AS order_id FROM purchase_orders

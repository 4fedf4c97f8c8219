-- Processed order links: renamed only.
SELECT n_id_vd_fil AS receipt_id, n_id_pdd AS order_id, n_id_fil AS branch_id FROM order_receipts

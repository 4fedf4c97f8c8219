-- Processed sale items: renamed only.
SELECT n_id_it AS item_id, v_it_vd_conv AS discount_type, n_vlr_vd AS unit_price, n_qtd AS quantity,
       n_id_vd_fil AS receipt_id
FROM receipt_lines

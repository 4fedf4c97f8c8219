-- Lines, units and value per discount type.
SELECT v_it_vd_conv AS discount_type, count(*) AS n_lines, coalesce(sum(n_qtd), 0) AS n_units,
       CAST(coalesce(sum(n_vlr_vd * n_qtd), 0) AS DECIMAL(38, 2)) AS value
FROM receipt_lines GROUP BY v_it_vd_conv

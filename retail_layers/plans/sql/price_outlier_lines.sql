-- Lines priced above three times or below a third of their item's median.
WITH l AS (SELECT * FROM receipt_lines WHERE n_id_it IS NOT NULL AND n_vlr_vd IS NOT NULL),
m AS (SELECT n_id_it, quantile_cont(CAST(n_vlr_vd AS DOUBLE), 0.5) AS item_median FROM l GROUP BY n_id_it)
SELECT l.n_id_it, l.v_it_vd_conv, l.n_vlr_vd, l.n_qtd, l.n_id_vd_fil, m.item_median
FROM l JOIN m USING (n_id_it)
WHERE m.item_median > 0
  AND (l.n_vlr_vd > CAST(m.item_median AS DECIMAL(20,3)) * 3 OR l.n_vlr_vd * 3 < CAST(m.item_median AS DECIMAL(20,3)))

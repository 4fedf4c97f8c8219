-- Receipt numbers by their number of item lines.
SELECT n_lines, count(*) AS n_receipts FROM (
  SELECT (SELECT count(*) FROM receipt_lines l WHERE l.n_id_vd_fil = r.n_id_vd_fil) AS n_lines
  FROM (SELECT DISTINCT n_id_vd_fil FROM receipts WHERE n_id_vd_fil IS NOT NULL) r) t
GROUP BY n_lines

-- Receipt numbers used by two or more branches, with their line counts.
SELECT r.n_id_vd_fil AS receipt_id, r.n_branches,
       (SELECT count(*) FROM receipt_lines l WHERE l.n_id_vd_fil = r.n_id_vd_fil) AS n_lines
FROM (SELECT n_id_vd_fil, count(DISTINCT n_id_fil) AS n_branches FROM receipts
      WHERE n_id_vd_fil IS NOT NULL GROUP BY n_id_vd_fil HAVING count(DISTINCT n_id_fil) >= 2) r

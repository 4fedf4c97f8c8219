-- Receipts by their number of order links.
SELECT n_links, count(*) AS n_receipts FROM (
  SELECT (SELECT count(*) FROM order_receipts k WHERE k.n_id_fil = r.n_id_fil AND k.n_id_vd_fil = r.n_id_vd_fil) AS n_links
  FROM receipts r WHERE r.n_id_fil IS NOT NULL) t
GROUP BY n_links

-- Items on at least one percent of all sale lines, with their exact share.
SELECT n_id_it AS item_id, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM receipt_lines) AS share_est
FROM receipt_lines WHERE n_id_it IS NOT NULL GROUP BY n_id_it
HAVING CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM receipt_lines) >= 0.01

-- Receipt customer ids that miss the export only by case or outer white space.
WITH norm_s AS (
  SELECT DISTINCT v_id_cli, translate(regexp_replace(v_id_cli, '^[ \t\n]+|[ \t\n]+\z', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS k
  FROM shoppers WHERE v_id_cli IS NOT NULL),
r AS (SELECT v_cli_cod, count(*) AS n_receipts FROM receipts WHERE v_cli_cod IS NOT NULL GROUP BY v_cli_cod)
SELECT r.v_cli_cod, r.n_receipts, count(*) AS n_candidates
FROM r JOIN norm_s s ON translate(regexp_replace(r.v_cli_cod, '^[ \t\n]+|[ \t\n]+\z', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = s.k
WHERE NOT EXISTS (SELECT 1 FROM shoppers x WHERE x.v_id_cli = r.v_cli_cod)
GROUP BY r.v_cli_cod, r.n_receipts

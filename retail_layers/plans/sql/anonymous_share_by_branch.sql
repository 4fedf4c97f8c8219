-- Share of receipts without a customer per branch.
SELECT n_id_fil AS branch_id, count(*) AS n_receipts, count(*) FILTER (WHERE v_cli_cod IS NULL) AS n_anonymous,
       CAST(count(*) FILTER (WHERE v_cli_cod IS NULL) AS DOUBLE) / count(*) AS anonymous_share
FROM receipts WHERE n_id_fil IS NOT NULL GROUP BY n_id_fil

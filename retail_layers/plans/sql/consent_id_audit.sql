-- Audit of consent ids: rows, nulls, distinct (null as one), malformed, without letter or digit.
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE v_id_cli IS NULL) AS n_null_id,
       (SELECT count(*) FROM (SELECT DISTINCT v_id_cli FROM contact_consents)) AS n_distinct_id,
       count(*) FILTER (WHERE v_id_cli IS NOT NULL AND NOT regexp_matches(v_id_cli, '^[0-9a-fA-F]{20}' || chr(10) || '?$')) AS n_violations,
       count(*) FILTER (WHERE v_id_cli IS NOT NULL AND NOT regexp_matches(v_id_cli, '[a-zA-Z]')) AS n_no_letter,
       count(*) FILTER (WHERE v_id_cli IS NOT NULL AND NOT regexp_matches(v_id_cli, '[0-9]')) AS n_no_digit
FROM contact_consents

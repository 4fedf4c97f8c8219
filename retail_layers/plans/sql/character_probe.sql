-- Each consent id with its first ASCII letter and first digit.
SELECT v_id_cli AS value, regexp_extract(v_id_cli, '[a-zA-Z]', 0) AS first_letter,
       regexp_extract(v_id_cli, '[0-9]', 0) AS first_digit
FROM contact_consents

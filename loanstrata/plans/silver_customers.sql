SELECT customer_id,
       CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\d') THEN try_cast(created_at AS DATE) END AS created_at,
       CASE WHEN regexp_full_match(birth_date, '\d{4}-\d\d-\d\d') THEN try_cast(birth_date AS DATE) END AS birth_date,
       CASE WHEN trim(province, ' ') <> '' THEN province ELSE 'UNKNOWN' END AS province,
       segment,
       coalesce(trim(c.province, ' ') = '', true) AS is_province_imputed
FROM (
    SELECT * FROM customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY created_at DESC, birth_date DESC, province DESC, segment DESC) = 1
) c

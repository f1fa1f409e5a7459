-- Rows of system 1000 conformed to the eight customer columns.
SELECT sc.system || sc.source_id AS id, sc.name AS customname, sc.type_code AS customtype, sc.address,
           CASE sc.system WHEN '1000' THEN ap.name WHEN '3000' THEN sc.province ELSE '' END AS province,
           CASE sc.system WHEN '1000' THEN ac.name WHEN '3000' THEN sc.city ELSE '' END AS city,
           sc.contact AS contactname,
           CASE WHEN sc.system = 'n5000' THEN coalesce(sc.mobile, sc.landline) ELSE sc.mobile END AS phone
FROM source_customers sc
    LEFT JOIN area ap ON ap.id = sc.province_id
    LEFT JOIN area ac ON ac.id = sc.city_id
WHERE sc.system = '1000'

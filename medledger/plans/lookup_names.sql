-- Area names of the province and city codes of system 1000 rows.
SELECT sc.system, sc.source_id, sc.province_id, sc.city_id, ap.name AS province_name, ac.name AS city_name
FROM source_customers sc
LEFT JOIN area ap ON ap.id = sc.province_id
LEFT JOIN area ac ON ac.id = sc.city_id
WHERE sc.system = '1000'

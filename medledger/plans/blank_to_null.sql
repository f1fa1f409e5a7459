-- Exactly empty strings as null.
SELECT nullif(system, '') AS system, nullif(source_id, '') AS source_id, nullif(name, '') AS name,
       nullif(type_code, '') AS type_code, nullif(address, '') AS address, province_id, city_id,
       nullif(province, '') AS province, nullif(city, '') AS city, nullif(contact, '') AS contact,
       nullif(mobile, '') AS mobile, nullif(landline, '') AS landline, updated_at
FROM source_customers

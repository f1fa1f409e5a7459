-- Mobile, else landline.
SELECT system, source_id, mobile, landline, coalesce(mobile, landline) AS phone FROM source_customers

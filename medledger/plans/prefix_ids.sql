-- System code followed by the source id.
SELECT system, source_id, system || source_id AS id FROM source_customers

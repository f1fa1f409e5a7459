-- Source rows numbered from 0 in order of system, source id, update time, name and address.
SELECT row_number() OVER (ORDER BY system NULLS FIRST, source_id NULLS FIRST, updated_at NULLS FIRST,
                                   name NULLS FIRST, address NULLS FIRST) - 1 AS seq,
       system, source_id, updated_at, name, address
FROM source_customers

-- Distinct (id, name, business type) over both sides.
SELECT DISTINCT id AS customerid, name AS customername, business_type AS customertype FROM parties

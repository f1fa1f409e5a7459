-- Ledger measures truncated toward zero, widened and negated.
SELECT saledtlid, TRY_CAST(trunc(qty) AS INTEGER) AS qty_int, CAST(qty AS DOUBLE) AS qty_double,
       -TRY_CAST(trunc(qty) AS INTEGER) AS qty_neg, TRY_CAST(trunc(amount) AS INTEGER) AS amount_int
FROM ledger

-- The symbol dimension with the staged symbols added in order of their spelling.
SELECT *, false AS is_new FROM dim_symbol
UNION ALL
SELECT (SELECT coalesce(max(symbol_id), 0) FROM dim_symbol) + row_number() OVER (ORDER BY symbol),
       symbol, NULL, true
FROM (SELECT symbol FROM stg_price EXCEPT SELECT symbol FROM dim_symbol)

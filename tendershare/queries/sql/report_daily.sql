SELECT row_number() OVER (ORDER BY dia)::INT AS position, dia, valor_total / 1e6 AS valor_milhoes
FROM daily_series WHERE dia IS NOT NULL

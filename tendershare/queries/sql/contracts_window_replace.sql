SELECT dia, count(*) FILTER (NOT is_refetched) AS rows_before, count(*) FILTER (stays) AS rows_after,
       sum(if(is_refetched, 0, amount))::DOUBLE AS valor_before, sum(if(stays, amount, 0))::DOUBLE AS valor_after
FROM (SELECT *, is_refetched = coalesce(dia BETWEEN DATE '2026-04-01' AND DATE '2026-06-01', false) AS stays
      FROM both_collections)
WHERE stays OR NOT is_refetched GROUP BY dia

SELECT 'as_collected' AS basis, * FROM participation
UNION ALL
SELECT 'deduplicated', n, n_all, if(n_all = 0, 0, n / n_all), v, v_all, if(v_all = 0, 0, v / v_all)
FROM (SELECT count(*) FILTER (is_mei) AS n, count(*) AS n_all, (sum(amount) FILTER (is_mei))::DOUBLE AS v,
             sum(amount)::DOUBLE AS v_all FROM facts)

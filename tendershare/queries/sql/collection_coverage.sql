WITH runs AS (
    SELECT run_id, data_inicial, data_final, bool_or(http_status = 204 OR len(documents) = 0) AS is_complete
    FROM responses GROUP BY run_id, data_inicial, data_final
)
SELECT dia, count(run_id) AS n_runs, count(*) FILTER (is_complete) AS n_complete_runs, n_complete_runs > 0 AS is_covered
FROM window_days
LEFT JOIN runs ON dia BETWEEN try_strptime(data_inicial, '%Y%m%d') AND try_strptime(data_final, '%Y%m%d')
GROUP BY dia

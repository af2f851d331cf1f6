WITH kinds AS (
    SELECT *, CASE WHEN len(documents) > 0 THEN 'data' WHEN http_status = 204 OR len(documents) = 0 THEN 'end'
                   WHEN http_status = 400 AND contains(lower(body), 'tamanho') THEN 'size' ELSE 'failure' END AS kind
    FROM responses
),
fetched AS (SELECT run_id AS run, numero_controle FROM landed JOIN contract_pages USING (response_id))
SELECT run_id, count(*) AS n_responses, count(*) FILTER (kind = 'data') AS n_data_pages,
       count(*) FILTER (kind = 'size') AS n_size_refusals, count(*) FILTER (kind = 'failure') AS n_failures,
       min(tamanho_pagina) AS min_page_size,
       (SELECT count(*) FROM fetched WHERE run = run_id) AS n_records,
       (SELECT count(DISTINCT numero_controle) FROM fetched WHERE run = run_id) AS n_contracts,
       bool_or(kind = 'end') AS is_complete
FROM kinds GROUP BY run_id

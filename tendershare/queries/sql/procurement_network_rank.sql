WITH RECURSIVE arcs AS (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS chance
    FROM (SELECT unnest(ends) AS source, unnest(list_reverse(ends)) AS target
          FROM (SELECT [['supplier', fornecedor_cnpj], ['agency', orgao_cnpj]] AS ends
                FROM mei_facts WHERE orgao_cnpj IS NOT NULL))
    GROUP BY source, target
),
scores AS (
    SELECT source AS node, count(*) AS degree, count(*) OVER () AS n, 1 / count(*) OVER () AS score, 0 AS step
    FROM arcs GROUP BY source
    UNION ALL
    SELECT target, count(*), n, 0.15 / n + 0.85 * sum(score * chance), step + 1
    FROM scores JOIN arcs ON source = node WHERE step < 20 GROUP BY target, n, step
)
SELECT node[1] AS node_type, node[2] AS node_id, degree, score FROM scores WHERE step = 20

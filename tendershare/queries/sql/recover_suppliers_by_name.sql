WITH typed AS (
    SELECT numero_controle, regexp_replace(strip_accents(upper(nomerazaosocialfornecedor)), '[^A-Z]', '', 'g') AS name
    FROM latest WHERE upper(tipopessoa) = 'PJ' AND fornecedor_cnpj IS NULL AND length(name) >= 10
),
registered AS (
    SELECT cnpj, regexp_replace(strip_accents(upper(razao_social)), '[^A-Z]', '', 'g') AS name
    FROM registry WHERE cnpj IS NOT NULL AND length(name) >= 10
)
SELECT numero_controle, cnpj, min(levenshtein(t.name, r.name))::INT AS distance
FROM typed t JOIN registered r ON length(r.name) BETWEEN length(t.name) - 2 AND length(t.name) + 2
WHERE levenshtein(t.name, r.name) <= 2 GROUP BY numero_controle, cnpj

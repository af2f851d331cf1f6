WITH RECURSIVE contacts AS (
    SELECT DISTINCT lpad(cnpj_root, 8, '0') AS root,
           unnest(['p' || regexp_replace(phone, '[^0-9]+', '', 'g'), 'e' || lower(trim(email, ' '))]) AS contact
    FROM establishments WHERE cnpj_root IS NOT NULL
),
telling AS (SELECT * FROM contacts WHERE length(contact) > 1 QUALIFY count(*) OVER (PARTITION BY contact) BETWEEN 2 AND 20),
links AS (SELECT DISTINCT a.root, b.root AS other FROM telling a JOIN telling b USING (contact)),
reach AS (SELECT * FROM links UNION SELECT reach.root, links.other FROM reach JOIN links ON links.root = reach.other)
SELECT root AS cnpj_root, min(other) AS group_root, count(DISTINCT other) AS group_size,
       coalesce(sum(amount), 0)::DOUBLE AS group_mei_valor
FROM reach LEFT JOIN mei_facts ON left(fornecedor_cnpj, 8) = other GROUP BY root

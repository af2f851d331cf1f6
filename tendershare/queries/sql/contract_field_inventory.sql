WITH RECURSIVE fields AS (
    SELECT file_name, entry.key AS field_path, entry.value FROM json_lines, json_each(document) entry
    UNION ALL
    SELECT file_name, field_path || '.' || entry.key, entry.value
    FROM (SELECT * FROM fields WHERE json_type(value) = 'OBJECT') parent, json_each(parent.value) entry
)
SELECT field_path,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(value)) END AS json_type,
       count(*) AS n_lines, count(DISTINCT file_name) AS n_files
FROM fields GROUP BY 1, 2

WITH pies AS (
    SELECT *, least(greatest(true_share, 0.0001), 0.9999) AS share, 100 * share AS p
    FROM (SELECT 'count' AS basis, by_count AS true_share, n_all || ' contratos' AS total_label,
                 n_mei || ' com MEI' AS mei_label FROM headline
          UNION ALL SELECT 'value', by_value, v_all, v_mei FROM headline)
    WHERE (SELECT by_count <> 0 OR by_value <> 0 FROM headline)
)
SELECT basis, 'MEI' AS slice, share,
       CASE WHEN p < 0.01 THEN printf('%.4f%%', p) WHEN p < 0.1 THEN printf('%.3f%%', p)
            ELSE printf('%.2f%%', p) END AS share_label,
       total_label, mei_label
FROM pies
UNION ALL SELECT basis, 'Outros', 1 - share, NULL, total_label, mei_label FROM pies

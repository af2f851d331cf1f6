SELECT position, card,
       coalesce(text, CASE WHEN p < 0.01 THEN printf('%.4f%%', p) WHEN p < 0.1 THEN printf('%.3f%%', p)
                           ELSE printf('%.2f%%', p) END) AS value,
       detail, '10/05/2026' AS generated_on
FROM (
    SELECT 1 AS position, 'share_by_count' AS card, 100 * by_count AS p, NULL AS text,
           n_mei || ' de ' || n_all || ' contratos' AS detail FROM headline
    UNION ALL SELECT 2, 'share_by_value', 100 * by_value, NULL, v_mei || ' de ' || v_all FROM headline
    UNION ALL SELECT 3, 'mei_value', NULL, v_mei, NULL FROM headline
    UNION ALL SELECT 4, 'mei_count', NULL, n_mei, NULL FROM headline
)

SELECT position, section, n_rows, n_rows = 0 AS is_placeholder, valor_shown, DATE '2026-05-10' AS generated_on
FROM (
    SELECT 1 AS position, 'cards' AS section, 4 AS n_rows, NULL AS valor_shown
    UNION ALL SELECT 2, 'share_slices', if(by_count = 0 AND by_value = 0, 0, 4), NULL FROM headline
    UNION ALL SELECT 3, 'states', count(*), sum(valor_total) FROM state_ranking WHERE position <= 10
    UNION ALL SELECT 4, 'daily', count(*), sum(valor_total) FROM daily_series WHERE dia IS NOT NULL
    UNION ALL SELECT 5, 'activities', count(*), sum(valor_total) FROM activity_ranking WHERE position <= 15
    UNION ALL SELECT 6, 'agencies', count(*), sum(valor_total) FROM agency_ranking WHERE position <= 15
)

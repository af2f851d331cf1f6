SELECT numerocontrolepncp, valorglobal,
       CASE WHEN x >= 1e9 THEN printf('R$ %.2f bi', x / 1e9) WHEN x >= 1e6 THEN printf('R$ %.2f mi', x / 1e6)
            WHEN x >= 1e3 THEN printf('R$ %.1f mil', x / 1e3) ELSE printf('R$ %.2f', x) END AS label
FROM (SELECT *, amount::DOUBLE AS x FROM records)

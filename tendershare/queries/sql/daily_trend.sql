SELECT d.dia, count(*) FILTER (is_mei AND f.dia = d.dia) AS qtd_mei,
       sum(if(f.dia = d.dia, mei_amount, 0))::DOUBLE AS valor_mei,
       sum(if(f.dia >= DATE '2025-11-07', mei_amount, 0))::DOUBLE AS valor_acumulado,
       sum(if(f.dia > d.dia - 7, mei_amount, 0))::DOUBLE / 7 AS valor_media_7d,
       coalesce(avg(is_mei::INT) FILTER (f.dia > d.dia - 7), 0) AS share_7d
FROM window_days d LEFT JOIN facts f ON f.dia BETWEEN DATE '2025-11-01' AND d.dia GROUP BY d.dia

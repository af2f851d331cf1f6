WITH dated AS (
    SELECT *, date_trunc('month', min(dia) OVER (PARTITION BY fornecedor_cnpj))::DATE AS cohort_month
    FROM mei_facts WHERE dia IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT fornecedor_cnpj) AS cohort_size FROM dated GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, dia)::INT AS months_since, cohort_size,
       count(DISTINCT fornecedor_cnpj) AS n_active, n_active / cohort_size AS retention, sum(amount)::DOUBLE AS valor_total
FROM dated JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3

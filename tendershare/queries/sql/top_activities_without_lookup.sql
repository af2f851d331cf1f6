SELECT * REPLACE (cnae_codigo AS cnae_descricao) FROM activity_ranking WHERE position <= 50

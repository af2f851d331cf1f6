SELECT * FROM establishments UNION ALL BY NAME SELECT * FROM establishments_prior

SELECT * FROM state_ranking

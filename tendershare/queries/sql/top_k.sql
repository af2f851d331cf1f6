SELECT * FROM supplier_ranking WHERE position <= 50

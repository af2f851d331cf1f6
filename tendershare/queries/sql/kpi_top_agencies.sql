SELECT * FROM agency_ranking WHERE position <= 50

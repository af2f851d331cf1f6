SELECT * FROM activity_ranking WHERE position <= 50

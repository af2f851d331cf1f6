SELECT * FROM daily_series

SELECT * FROM registry ORDER BY ALL NULLS LAST LIMIT 5

SELECT * EXCLUDE (position) FROM supplier_ranking ORDER BY position

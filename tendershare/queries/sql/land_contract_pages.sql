SELECT * EXCLUDE (document) FROM landed

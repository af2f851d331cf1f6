SELECT * EXCLUDE (document) FROM staged

SELECT * FROM tax_options

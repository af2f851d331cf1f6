SELECT * FROM tax_options WHERE upper(trim(mei_option, ' ')) = 'S'

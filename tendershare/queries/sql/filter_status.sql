SELECT * FROM establishments WHERE trim(status_code, ' ') = '1'

SELECT * FROM agency_valid_shares

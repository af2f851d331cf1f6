SELECT *, least(greatest(coalesce(share, 0), 0.0001), 0.9999) AS drawn FROM agency_valid_shares

SELECT numerocontrolepncp, nifornecedor, coalesce(regexp_replace(nifornecedor, '[^0-9]+', '', 'g'), '') AS digits
FROM contracts

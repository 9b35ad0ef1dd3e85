SELECT unnest(entry, recursive := true) FROM claims_by_run WHERE is_final

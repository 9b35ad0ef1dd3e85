SELECT unnest(entry, recursive := true) FROM providers_by_run WHERE is_final

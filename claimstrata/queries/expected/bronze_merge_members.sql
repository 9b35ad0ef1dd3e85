SELECT unnest(entry, recursive := true) FROM members_by_run WHERE is_final

-- The values that each usable rule counts as unexpected.
SELECT rule_id, rule_type, cell, row_count
FROM usable_rules JOIN landed_values USING (dataset, column_name)
WHERE CASE rule_type
    WHEN 'not_null' THEN cell IS NULL
    WHEN 'in_set' THEN NOT list_contains(entries, cell)
    WHEN 'between' THEN cell::DOUBLE < min_value OR cell::DOUBLE > max_value
    WHEN 'regex' THEN NOT regexp_matches(cell, regex)
END

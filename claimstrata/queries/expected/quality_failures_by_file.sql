WITH checks AS (
    SELECT 'claims' AS dataset, source_file, unnest(map_entries(MAP {
        'not_null claim_id': claim_id IS NULL,
        'not_null member_id': member_id IS NULL,
        'not_null provider_id': provider_id IS NULL,
        'not_null service_date': service_date IS NULL,
        'not_null paid_amount': paid_amount IS NULL,
        'not_null ingested_at': ingested_at IS NULL,
        'in_set claim_status': claim_status NOT IN ('paid', 'denied', 'pending', 'PAID', 'DENIED', 'PENDING'),
        'between billed_amount': billed_amount < 0,
        'between paid_amount': paid_amount < 0
    })) AS rule
    FROM claims
    UNION ALL
    SELECT 'members', source_file, unnest(map_entries(MAP {
        'not_null member_id': member_id IS NULL,
        'not_null full_name': full_name IS NULL,
        'not_null plan_id': plan_id IS NULL,
        'in_set gender': gender NOT IN ('F', 'M', 'U', 'O'),
        'regex state': NOT regexp_full_match(state, '[A-Z]{2}')
    }))
    FROM members
    UNION ALL
    SELECT 'providers', source_file, unnest(map_entries(MAP {
        'not_null provider_id': provider_id IS NULL,
        'not_null provider_name': provider_name IS NULL,
        'not_null specialty': specialty IS NULL,
        'not_null npi': npi IS NULL,
        'regex npi': NOT regexp_full_match(npi, '[0-9]{10}'),
        'regex state': NOT regexp_full_match(state, '[A-Z]{2}')
    }))
    FROM providers
)
SELECT
    dataset, source_file, split_part(rule.key, ' ', 1) AS rule_type, split_part(rule.key, ' ', 2) AS column_name,
    count(*) AS element_count, count(*) FILTER (rule.value) AS unexpected_count
FROM checks
GROUP BY 1, 2, 3, 4
HAVING unexpected_count > 0

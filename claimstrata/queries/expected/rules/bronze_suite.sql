-- The bronze suites on `bronze_claims`, `bronze_members` and `bronze_providers`, as `suite` and `cells`.
suite(datasets, rule_type, column_names, argument) AS (VALUES
    (['claims', 'members', 'providers'], 'columns_match', ['*'], NULL),
    (['claims', 'members', 'providers'], 'not_null', ['record_hash'], NULL),
    (['claims'], 'contains_set', ['record_source'], 'claims'),
    (['claims'], 'not_null', ['claim_id', 'member_id', 'provider_id', 'service_date', 'paid_amount', 'ingested_at'], NULL),
    (['claims'], 'in_set', ['claim_status'], 'paid|denied|pending|PAID|DENIED|PENDING'),
    (['claims'], 'between', ['billed_amount', 'paid_amount'], '0'),
    (['members'], 'contains_set', ['record_source'], 'members'),
    (['members'], 'not_null', ['member_id', 'full_name', 'plan_id'], NULL),
    (['members'], 'in_set', ['gender'], 'F|M|U|O'),
    (['members', 'providers'], 'regex', ['state'], '[A-Z]{2}'),
    (['providers'], 'contains_set', ['record_source'], 'providers'),
    (['providers'], 'not_null', ['provider_id', 'provider_name', 'specialty', 'npi'], NULL),
    (['providers'], 'regex', ['npi'], '[0-9]{10}')
), cells AS (
    (WITH checked AS (SELECT *, ${claim_hash} AS record_hash FROM bronze_claims) SELECT 'claims' AS dataset, * ${cells})
    UNION ALL (WITH checked AS (SELECT *, ${member_hash} AS record_hash FROM bronze_members) SELECT 'members', * ${cells})
    UNION ALL
    (WITH checked AS (SELECT *, ${provider_hash} AS record_hash FROM bronze_providers) SELECT 'providers', * ${cells})
)

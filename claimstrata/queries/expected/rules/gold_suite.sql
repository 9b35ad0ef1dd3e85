-- The gold suites on the two reports of `silver`, as `suite` and `cells`.
suite(datasets, rule_type, column_names, argument) AS (VALUES
    (['monthly_cost_by_plan_state', 'provider_specialty_summary'], 'columns_match', ['*'], NULL),
    (['monthly_cost_by_plan_state', 'provider_specialty_summary'], 'not_null', ['claim_month'], NULL),
    (['monthly_cost_by_plan_state', 'provider_specialty_summary'], 'between', ['total_paid_amount'], '0'),
    (
        ['monthly_cost_by_plan_state', 'provider_specialty_summary'],
        'between', ['total_claims', 'distinct_members', 'distinct_providers'], '1'
    ),
    (['monthly_cost_by_plan_state'], 'not_null', ['plan_id', 'member_state'], NULL),
    (['monthly_cost_by_plan_state'], 'regex', ['member_state'], '[A-Z]{2}'),
    (['monthly_cost_by_plan_state'], 'between', ['total_billed_amount', 'average_paid_amount'], '0'),
    (['monthly_cost_by_plan_state'], 'between', ['paid_to_billed_ratio'], '0 to 1'),
    (['provider_specialty_summary'], 'not_null', ['provider_specialty', 'provider_state'], NULL),
    (['provider_specialty_summary'], 'regex', ['provider_state'], '[A-Z]{2}'),
    (['provider_specialty_summary'], 'between', ['average_patient_responsibility', 'high_cost_claim_count'], '0')
), cells AS (
    (WITH checked AS (${monthly_cost}) SELECT 'monthly_cost_by_plan_state' AS dataset, * ${cells})
    UNION ALL (WITH checked AS (${provider_summary}) SELECT 'provider_specialty_summary', * ${cells})
)

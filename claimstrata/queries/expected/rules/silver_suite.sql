-- The silver suites on `silver` and its metrics, as `suite` and `cells`.
suite(datasets, rule_type, column_names, argument) AS (VALUES
    (['member_claims', 'claim_quality_metrics'], 'columns_match', ['*'], NULL),
    (['member_claims', 'claim_quality_metrics'], 'not_null', ['claim_month', 'plan_id'], NULL),
    (['member_claims', 'claim_quality_metrics'], 'in_set', ['claim_status'], 'PAID|DENIED|PENDING'),
    (['member_claims'], 'not_null', ['claim_id', 'member_id', 'provider_id', 'member_name', 'provider_name'], NULL),
    (['member_claims'], 'regex', ['member_state', 'provider_state'], '[A-Z]{2}'),
    (['member_claims'], 'regex', ['npi'], '[0-9]{10}'),
    (['member_claims'], 'between', ['paid_amount', 'patient_responsibility'], '0'),
    (['member_claims'], 'in_set', ['is_high_cost_claim'], 'true|false'),
    (['member_claims'], 'contains_set', ['record_source'], 'claims'),
    (['claim_quality_metrics'], 'not_null', ['claim_status'], NULL),
    (['claim_quality_metrics'], 'between', ['claim_count'], '1'),
    (['claim_quality_metrics'], 'between', ['total_billed_amount', 'total_paid_amount', 'average_patient_responsibility'], '0')
), cells AS (
    (WITH checked AS (FROM silver) SELECT 'member_claims' AS dataset, * ${cells})
    UNION ALL (WITH checked AS (${quality_metrics}) SELECT 'claim_quality_metrics', * ${cells})
)

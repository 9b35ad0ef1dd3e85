-- The outcome of the gold suites.
WITH ${gold_suite}
SELECT 'gold' AS layer, * FROM (${suite_results})

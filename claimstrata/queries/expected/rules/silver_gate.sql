-- The outcome of the silver suites.
WITH ${silver_suite}
SELECT 'silver' AS layer, * FROM (${suite_results})

-- The outcome of the bronze suites.
WITH ${bronze_suite}
SELECT 'bronze' AS layer, * FROM (${suite_results})

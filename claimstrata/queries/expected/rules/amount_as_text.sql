-- A function that writes an amount with the fewest digits, very large and very small ones with an exponent.
lambda amount: CASE
    WHEN isnan(amount) THEN 'NaN'
    WHEN isinf(amount) THEN IF(amount > 0, 'Infinity', '-Infinity')
    WHEN amount = 0 OR abs(amount) >= 0.001 AND abs(amount) < 1e7 THEN amount::VARCHAR
    ELSE regexp_replace(
        [form FOR form IN [printf('%.' || places || 'e', amount) FOR places IN range(1, 17)] IF form::DOUBLE = amount][1],
        'e\+?(-?)0*', 'E\1'
    )
END

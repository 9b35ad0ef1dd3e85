WITH bronze_providers AS (FROM providers)
${standard_providers}

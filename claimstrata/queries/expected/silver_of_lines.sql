-- Silver built from the bronze tables that the raw lines give.
WITH bronze_claims AS (FROM bronze_ingest_claims),
bronze_members AS (FROM bronze_ingest_members),
bronze_providers AS (FROM bronze_ingest_providers)
${member_claims}

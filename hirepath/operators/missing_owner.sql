-- Data-quality check missing_owner.
SELECT 'missing_owner' AS check_name, CAST(count(*) FILTER (WHERE (owner IS NULL OR trim(owner) = '')) AS BIGINT) AS n FROM candidates

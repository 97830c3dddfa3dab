-- Data-quality counts of the market pay map.
SELECT check_name, n FROM (
SELECT 0 AS ord, 'repeated_rows' AS check_name, CAST((SELECT count(*) FROM talent_market_map) - (SELECT count(*) FROM (SELECT DISTINCT * FROM talent_market_map)) AS BIGINT) AS n
UNION ALL SELECT 1, 'inverted_bands', CAST(count(*) FILTER (WHERE est_comp_low > est_comp_high) AS BIGINT) FROM talent_market_map
UNION ALL SELECT 2, 'missing_band', CAST(count(*) FILTER (WHERE est_comp_low IS NULL OR est_comp_high IS NULL) AS BIGINT) FROM talent_market_map
UNION ALL SELECT 3, 'missing_role_family', CAST(count(*) FILTER (WHERE role_family IS NULL OR trim(role_family) = '') AS BIGINT) FROM talent_market_map
UNION ALL SELECT 4, 'missing_location', CAST(count(*) FILTER (WHERE location IS NULL OR trim(location) = '') AS BIGINT) FROM talent_market_map
) ORDER BY ord

-- Each candidate's pay expectation against the market band of their role family and location.
WITH w AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS space),
c AS (
  SELECT candidate_id, nullif(trim(target_role, space), '') AS role, nullif(trim(location, space), '') AS location,
         CASE WHEN regexp_full_match(trim(compensation_expectation, space), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(compensation_expectation, space) AS DOUBLE) END AS pay_expectation
  FROM candidates, w
),
f AS (SELECT role_name, nullif(trim(role_family, space), '') AS role_family FROM role_families, w),
ends AS (
  SELECT trim(role_family, space) AS role_family, trim(location, space) AS location, unnest([est_comp_low, est_comp_high]) AS pay
  FROM talent_market_map, w WHERE est_comp_low + est_comp_high IS NOT NULL
),
b AS (SELECT role_family, location, min(pay) AS band_low, max(pay) AS band_high FROM ends GROUP BY ALL)
SELECT candidate_id, f.role_family, pay_expectation, band_low, band_high, pay_expectation > band_high AS above_band
FROM c LEFT JOIN f ON f.role_name = c.role LEFT JOIN b ON b.role_family = f.role_family AND b.location = c.location

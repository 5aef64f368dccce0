, covered AS (
  SELECT 'NDT7' AS data_source, k_cohort AS cohort, k_year AS year, k_month AS month,
    CASE WHEN EXISTS (SELECT 1 FROM ndt_map m WHERE m.cohort = s.k_cohort AND m.year = s.k_year
                      AND m.month = s.k_month AND m.client_city = s.client_city
                      AND m.client_country_code = s.client_country_code) THEN 'city'
         WHEN EXISTS (SELECT 1 FROM ndt_map m WHERE m.cohort = s.k_cohort AND m.year = s.k_year
                      AND m.month = s.k_month
                      AND m.client_country_code = s.client_country_code) THEN 'country'
         ELSE 'none' END AS coverage
  FROM ndt_keyed s
  UNION ALL
  SELECT 'Cloudflare AIM', k_cohort, k_year, k_month,
    CASE WHEN EXISTS (SELECT 1 FROM cf_map m WHERE m.cohort = s.k_cohort AND m.year = s.k_year
                      AND m.month = s.k_month AND m.client_city = s.client_city
                      AND m.client_country_code = s.client_country_code) THEN 'city'
         WHEN EXISTS (SELECT 1 FROM cf_map m WHERE m.cohort = s.k_cohort AND m.year = s.k_year
                      AND m.month = s.k_month
                      AND m.client_country_code = s.client_country_code) THEN 'country'
         ELSE 'none' END
  FROM cf_keyed s
)
SELECT data_source, cohort, year, month, count(*) AS staged,
  count(*) FILTER (WHERE coverage = 'city') AS city_listed,
  count(*) FILTER (WHERE coverage = 'country') AS country_listed,
  count(*) FILTER (WHERE coverage = 'none') AS unlisted,
  count(*) FILTER (WHERE coverage = 'city') / count(*) AS city_share,
  count(*) FILTER (WHERE coverage = 'country') / count(*) AS country_share,
  count(*) FILTER (WHERE coverage = 'none') / count(*) AS unlisted_share
FROM covered GROUP BY ALL

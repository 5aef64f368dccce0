, churn_sets AS (
  SELECT 'NDT7' AS data_source, cohort, client_country_code, client_city, year * 12 + month - 1 AS m,
    server_city || chr(1) || server_country_code AS server FROM ndt_best
  UNION ALL
  SELECT 'Cloudflare AIM', cohort, client_country_code, client_city, year * 12 + month - 1,
    server_airport_code FROM cf_best
),
churn_pairs AS (
  SELECT data_source, cohort, client_country_code, client_city, m, server,
    max(now) AS now, max(before) AS before
  FROM (SELECT *, 1 AS now, 0 AS before FROM churn_sets
        UNION ALL SELECT data_source, cohort, client_country_code, client_city, m + 1, server,
          0, 1 FROM churn_sets)
  WHERE m > 2024 * 12 AND m <= 2024 * 12 + 2
  GROUP BY ALL
)
SELECT data_source, cohort, client_country_code, client_city,
  CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month,
  count(*) FILTER (WHERE now = 1 AND before = 1) AS kept,
  count(*) FILTER (WHERE now = 1 AND before = 0) AS added,
  count(*) FILTER (WHERE now = 0 AND before = 1) AS dropped
FROM churn_pairs GROUP BY ALL

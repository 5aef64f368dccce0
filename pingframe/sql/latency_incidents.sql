, daily AS (
  SELECT data_source, cohort, client_country_code, CAST(test_time AT TIME ZONE 'UTC' AS DATE) AS test_date,
    count(*) AS tests, quantile_cont(CAST(download_latency_ms AS DOUBLE), 0.5) AS median_ms
  FROM facts_keyed GROUP BY ALL
),
shifted AS (
  SELECT *, median_ms / nullif(quantile_cont(median_ms, 0.5) OVER (
    PARTITION BY data_source, cohort, client_country_code ORDER BY test_date
    RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS ratio
  FROM daily
),
bad AS (SELECT * FROM shifted WHERE ratio >= 1.5),
-- A run is named by its first day: the last bad day that no bad day precedes.
runs AS (
  SELECT b.*, (SELECT max(s.test_date) FROM bad s
    WHERE s.data_source = b.data_source AND s.cohort = b.cohort AND s.client_country_code = b.client_country_code
      AND s.test_date <= b.test_date AND NOT EXISTS (SELECT 1 FROM bad p
        WHERE p.data_source = s.data_source AND p.cohort = s.cohort AND p.client_country_code = s.client_country_code
          AND p.test_date = s.test_date - 1)) AS first_day
  FROM bad b
)
SELECT data_source, cohort, client_country_code, first_day, max(test_date) AS last_day, CAST(count(*) AS INTEGER) AS days,
  CAST(sum(tests) AS BIGINT) AS tests, max(ratio) AS peak_ratio, arg_min(test_date, struct_pack(r := -ratio, d := test_date)) AS peak_day
FROM runs GROUP BY data_source, cohort, client_country_code, first_day

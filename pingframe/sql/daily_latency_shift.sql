SELECT data_source, cohort, client_country_code, test_date, tests, median_download_latency_ms,
  quantile_cont(median_download_latency_ms, 0.5) OVER weeks AS baseline_latency_ms,
  CAST(count(median_download_latency_ms) OVER weeks AS INTEGER) AS baseline_days,
  median_download_latency_ms / nullif(quantile_cont(median_download_latency_ms, 0.5) OVER weeks, 0)
    AS latency_ratio
FROM (
  SELECT data_source, cohort, client_country_code, CAST(test_time AT TIME ZONE 'UTC' AS DATE) AS test_date,
    count(*) AS tests,
    quantile_cont(CAST(download_latency_ms AS DOUBLE), 0.5) AS median_download_latency_ms
  FROM facts_keyed GROUP BY ALL)
WINDOW weeks AS (PARTITION BY data_source, cohort, client_country_code ORDER BY test_date
  RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)

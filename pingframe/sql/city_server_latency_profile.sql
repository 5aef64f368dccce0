SELECT cohort, year, month, client_country_code, client_city, server_country_code, server_city,
  count(*) AS tests, min(download_latency_ms) AS min_download_latency_ms,
  quantile_cont(CAST(download_latency_ms AS DOUBLE), 0.5) AS median_download_latency_ms
FROM facts_keyed GROUP BY ALL

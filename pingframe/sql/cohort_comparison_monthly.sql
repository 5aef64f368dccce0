SELECT client_country_code, year, month, data_source, cohort, count(*) AS tests,
  quantile_cont(CAST(download_throughput_mbps AS DOUBLE), 0.5) AS median_download_mbps,
  quantile_cont(CAST(upload_throughput_mbps AS DOUBLE), 0.5) AS median_upload_mbps,
  quantile_cont(CAST(download_latency_ms AS DOUBLE), 0.5) AS median_download_latency_ms,
  quantile_cont(CAST(upload_latency_ms AS DOUBLE), 0.5) AS median_upload_latency_ms
FROM facts_keyed GROUP BY ALL

SELECT cohort, year, month, client_city, client_country_code, server_airport_code,
  download_latency_ms, upload_latency_ms
FROM cf_samples

SELECT cohort, year, month, client_city, client_country_code, download_threshold_ms,
  upload_threshold_ms
FROM cf_thresholds

SELECT cohort, year, month, client_city, client_country_code, download_threshold_us,
  upload_threshold_us
FROM ndt_thresholds

SELECT cohort, year, month, client_city, client_country_code, server_city, server_country_code,
  download_rtt_us, upload_rtt_us
FROM ndt_samples

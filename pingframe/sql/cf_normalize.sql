SELECT uuid, test_time, client_city, client_region, client_country_code, server_airport_code,
  asn, CAST(packet_loss_rate AS DECIMAL(10,5)) AS packet_loss_rate,
  CAST(download_throughput_mbps AS DECIMAL(10,5)) AS download_throughput_mbps,
  download_latency_ms, CAST(download_jitter_ms AS DECIMAL(10,5)) AS download_jitter_ms,
  CAST(upload_throughput_mbps AS DECIMAL(10,5)) AS upload_throughput_mbps,
  upload_latency_ms, CAST(upload_jitter_ms AS DECIMAL(10,5)) AS upload_jitter_ms, date
FROM cf_flat

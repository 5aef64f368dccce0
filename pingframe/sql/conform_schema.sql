SELECT uuid, test_time, client_city, client_region, client_country_code, server_city,
  server_country_code, asn, data_source, packet_loss_rate, download_throughput_mbps,
  download_latency_ms, download_jitter_ms, upload_throughput_mbps, upload_latency_ms,
  upload_jitter_ms, source_date, accepted, reasons
FROM checked

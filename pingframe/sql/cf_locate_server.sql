SELECT s.uuid, s.test_time, s.client_city, s.client_region, s.client_country_code,
  ap.airport_city AS server_city, ap.country_code AS server_country_code, s.asn,
  s.packet_loss_rate, s.download_throughput_mbps, s.download_latency_ms, s.download_jitter_ms,
  s.upload_throughput_mbps, s.upload_latency_ms, s.upload_jitter_ms, s.date
FROM cf_stage s JOIN airport_table ap ON s.server_airport_code = ap.airport_code

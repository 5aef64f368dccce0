SELECT 'NDT7' AS feed, NULLIF(uuid, '') AS uuid, test_time, NULLIF(client_city, '') AS client_city,
  NULLIF(client_region, '') AS client_region, NULLIF(client_country_code, '') AS client_country_code,
  NULLIF(server_city, '') AS server_city, NULLIF(server_country_code, '') AS server_country_code,
  asn, CAST(packet_loss_rate AS DECIMAL(10,5)) AS packet_loss_rate,
  CAST(download_throughput_mbps AS DECIMAL(10,5)) AS download_throughput_mbps,
  download_latency_ms, CAST(download_jitter_ms AS DECIMAL(10,5)) AS download_jitter_ms,
  CAST(upload_throughput_mbps AS DECIMAL(10,5)) AS upload_throughput_mbps,
  upload_latency_ms, CAST(upload_jitter_ms AS DECIMAL(10,5)) AS upload_jitter_ms, date,
  CAST(NULL AS VARCHAR) AS server_airport_code
FROM ndt_flat
UNION ALL
SELECT 'Cloudflare AIM', NULLIF(uuid, ''), test_time, NULLIF(client_city, ''),
  NULLIF(client_region, ''), NULLIF(client_country_code, ''), NULL, NULL,
  asn, CAST(packet_loss_rate AS DECIMAL(10,5)),
  CAST(download_throughput_mbps AS DECIMAL(10,5)), download_latency_ms,
  CAST(download_jitter_ms AS DECIMAL(10,5)), CAST(upload_throughput_mbps AS DECIMAL(10,5)),
  upload_latency_ms, CAST(upload_jitter_ms AS DECIMAL(10,5)), date,
  NULLIF(server_airport_code, '')
FROM cf_flat

SELECT uuid, test_time, client_city, client_region, client_country_code, server_city,
  server_country_code, asn, data_source, packet_loss_rate, download_throughput_mbps,
  download_latency_ms, download_jitter_ms, upload_throughput_mbps, upload_latency_ms,
  upload_jitter_ms
FROM telemetry_store
UNION ALL
SELECT uuid, test_time, client_city, client_region, client_country_code, server_city,
  server_country_code, asn, data_source, packet_loss_rate, download_throughput_mbps,
  download_latency_ms, download_jitter_ms, upload_throughput_mbps, upload_latency_ms,
  upload_jitter_ms
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY uuid
    ORDER BY source_date DESC, CASE WHEN data_source = 'NDT7' THEN 0 ELSE 1 END,
      test_time NULLS FIRST, client_city NULLS FIRST, client_region NULLS FIRST,
      client_country_code NULLS FIRST, server_city NULLS FIRST,
      server_country_code NULLS FIRST, asn NULLS FIRST, packet_loss_rate NULLS FIRST,
      download_throughput_mbps NULLS FIRST, download_latency_ms NULLS FIRST,
      download_jitter_ms NULLS FIRST, upload_throughput_mbps NULLS FIRST,
      upload_latency_ms NULLS FIRST, upload_jitter_ms NULLS FIRST) AS rn
  FROM checked
  WHERE accepted AND NOT EXISTS (SELECT 1 FROM telemetry_store t WHERE t.uuid = checked.uuid))
WHERE rn = 1

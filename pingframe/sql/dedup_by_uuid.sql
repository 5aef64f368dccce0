, stacked AS (
  SELECT 'NDT7' AS feed, uuid, test_time, client_city, client_region, client_country_code,
    server_city, server_country_code, asn, packet_loss_rate, download_throughput_mbps,
    download_latency_ms, download_jitter_ms, upload_throughput_mbps, upload_latency_ms,
    upload_jitter_ms, date, CAST(NULL AS VARCHAR) AS server_airport_code
  FROM ndt_ok
  UNION ALL
  SELECT 'Cloudflare AIM', uuid, test_time, client_city, client_region, client_country_code,
    NULL, NULL, asn, packet_loss_rate, download_throughput_mbps, download_latency_ms,
    download_jitter_ms, upload_throughput_mbps, upload_latency_ms, upload_jitter_ms, date,
    server_airport_code
  FROM cf_ok
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY feed, uuid, date
    ORDER BY test_time NULLS FIRST, client_city NULLS FIRST, client_region NULLS FIRST,
      client_country_code NULLS FIRST, server_city NULLS FIRST, server_country_code NULLS FIRST,
      asn NULLS FIRST, packet_loss_rate NULLS FIRST, download_throughput_mbps NULLS FIRST,
      download_latency_ms NULLS FIRST, download_jitter_ms NULLS FIRST,
      upload_throughput_mbps NULLS FIRST, upload_latency_ms NULLS FIRST,
      upload_jitter_ms NULLS FIRST, server_airport_code NULLS FIRST) AS rn
  FROM stacked)
WHERE rn = 1

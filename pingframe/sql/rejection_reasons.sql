, ndt_marks AS (
  SELECT date, list_filter([
      CASE WHEN uuid IS NULL THEN 'null:uuid' END,
      CASE WHEN test_time IS NULL THEN 'null:test_time' END,
      CASE WHEN client_country_code IS NULL THEN 'null:client_country_code' END,
      CASE WHEN asn IS NULL THEN 'null:asn' END,
      CASE WHEN length(uuid) > 255 THEN 'too_long:uuid' END,
      CASE WHEN length(client_city) > 255 THEN 'too_long:client_city' END,
      CASE WHEN length(client_region) > 255 THEN 'too_long:client_region' END,
      CASE WHEN length(client_country_code) > 2 THEN 'too_long:client_country_code' END,
      CASE WHEN abs(packet_loss_rate) >= 100000 THEN 'out_of_range:packet_loss_rate' END,
      CASE WHEN abs(download_throughput_mbps) >= 100000
           THEN 'out_of_range:download_throughput_mbps' END,
      CASE WHEN abs(download_jitter_ms) >= 100000 THEN 'out_of_range:download_jitter_ms' END,
      CASE WHEN abs(upload_throughput_mbps) >= 100000
           THEN 'out_of_range:upload_throughput_mbps' END,
      CASE WHEN abs(upload_jitter_ms) >= 100000 THEN 'out_of_range:upload_jitter_ms' END,
      CASE WHEN server_country_code IS NULL THEN 'null:server_country_code' END,
      CASE WHEN packet_loss_rate IS NULL THEN 'null:packet_loss_rate' END,
      CASE WHEN length(server_city) > 255 THEN 'too_long:server_city' END,
      CASE WHEN length(server_country_code) > 2 THEN 'too_long:server_country_code' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT NULLIF(uuid, '') AS uuid, test_time, NULLIF(client_city, '') AS client_city,
          NULLIF(client_region, '') AS client_region,
          NULLIF(client_country_code, '') AS client_country_code,
          NULLIF(server_city, '') AS server_city,
          NULLIF(server_country_code, '') AS server_country_code, asn, packet_loss_rate,
          download_throughput_mbps, download_jitter_ms, upload_throughput_mbps,
          upload_jitter_ms, date
        FROM ndt_flat WHERE asn IN (SELECT asn FROM ingest_list))
),
cf_marks AS (
  SELECT date, list_filter([
      CASE WHEN uuid IS NULL THEN 'null:uuid' END,
      CASE WHEN test_time IS NULL THEN 'null:test_time' END,
      CASE WHEN client_country_code IS NULL THEN 'null:client_country_code' END,
      CASE WHEN asn IS NULL THEN 'null:asn' END,
      CASE WHEN length(uuid) > 255 THEN 'too_long:uuid' END,
      CASE WHEN length(client_city) > 255 THEN 'too_long:client_city' END,
      CASE WHEN length(client_region) > 255 THEN 'too_long:client_region' END,
      CASE WHEN length(client_country_code) > 2 THEN 'too_long:client_country_code' END,
      CASE WHEN abs(packet_loss_rate) >= 100000 THEN 'out_of_range:packet_loss_rate' END,
      CASE WHEN abs(download_throughput_mbps) >= 100000
           THEN 'out_of_range:download_throughput_mbps' END,
      CASE WHEN abs(download_jitter_ms) >= 100000 THEN 'out_of_range:download_jitter_ms' END,
      CASE WHEN abs(upload_throughput_mbps) >= 100000
           THEN 'out_of_range:upload_throughput_mbps' END,
      CASE WHEN abs(upload_jitter_ms) >= 100000 THEN 'out_of_range:upload_jitter_ms' END,
      CASE WHEN server_airport_code IS NULL THEN 'null:server_airport_code' END,
      CASE WHEN length(server_airport_code) > 3 THEN 'too_long:server_airport_code' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT NULLIF(uuid, '') AS uuid, test_time, NULLIF(client_city, '') AS client_city,
          NULLIF(client_region, '') AS client_region,
          NULLIF(client_country_code, '') AS client_country_code,
          NULLIF(server_airport_code, '') AS server_airport_code, asn, packet_loss_rate,
          download_throughput_mbps, download_jitter_ms, upload_throughput_mbps,
          upload_jitter_ms, date
        FROM cf_flat WHERE asn IN (SELECT asn FROM ingest_list))
),
all_marks AS (
  SELECT 'NDT7' AS data_source, 'staging' AS step, date, unnest(reasons) AS reason
  FROM ndt_marks
  UNION ALL SELECT 'Cloudflare AIM', 'staging', date, unnest(reasons) FROM cf_marks
  UNION ALL SELECT data_source, 'facts', source_date, unnest(reasons) FROM checked
  WHERE NOT accepted
)
SELECT data_source, step, date, reason, count(*) AS rows FROM all_marks GROUP BY ALL

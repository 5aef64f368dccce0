, day_ndt AS (SELECT * FROM ndt_marked WHERE date = DATE '2024-01-15'),
day_cf AS (SELECT * FROM cf_marked WHERE date = DATE '2024-01-15'),
day_picks AS (
  SELECT data_source FROM (
    SELECT *, row_number() OVER (
      PARTITION BY uuid
      ORDER BY CASE WHEN data_source = 'NDT7' THEN 0 ELSE 1 END,
        test_time NULLS FIRST, client_city NULLS FIRST, client_region NULLS FIRST,
        client_country_code NULLS FIRST, server_city NULLS FIRST,
        server_country_code NULLS FIRST, asn NULLS FIRST, packet_loss_rate NULLS FIRST,
        download_throughput_mbps NULLS FIRST, download_latency_ms NULLS FIRST,
        download_jitter_ms NULLS FIRST, upload_throughput_mbps NULLS FIRST,
        upload_latency_ms NULLS FIRST, upload_jitter_ms NULLS FIRST) AS rn
    FROM checked
    WHERE accepted AND source_date = DATE '2024-01-15'
      AND NOT EXISTS (SELECT 1 FROM telemetry_store t WHERE t.uuid = checked.uuid))
  WHERE rn = 1
)
SELECT 'NDT7' AS data_source,
  (SELECT count(*) FROM day_ndt) AS staged,
  (SELECT count(*) FROM ndt_flat WHERE date = DATE '2024-01-15'
     AND asn IN (SELECT asn FROM ingest_list))
    - (SELECT count(*) FROM ndt_ok WHERE date = DATE '2024-01-15') AS stage_rejected,
  (SELECT count(*) FROM day_ndt WHERE NOT server_valid AND k_cohort = 'terrestrial')
    AS removed_terrestrial,
  (SELECT count(*) FROM day_ndt WHERE NOT server_valid AND k_cohort = 'starlink')
    AS removed_starlink,
  (SELECT count(*) FROM day_ndt s WHERE server_valid AND EXISTS (
     SELECT 1 FROM client_index i WHERE i.country_code = s.client_country_code
       AND i.alias = s.client_city)) AS client_city_matched,
  CAST(0 AS BIGINT) AS unknown_pop,
  (SELECT count(*) FROM checked WHERE source_date = DATE '2024-01-15' AND NOT accepted
     AND data_source = 'NDT7') AS final_rejected,
  (SELECT count(*) FROM day_picks WHERE data_source = 'NDT7') AS inserted
UNION ALL
SELECT 'Cloudflare AIM',
  (SELECT count(*) FROM day_cf),
  (SELECT count(*) FROM cf_flat WHERE date = DATE '2024-01-15'
     AND asn IN (SELECT asn FROM ingest_list))
    - (SELECT count(*) FROM cf_ok WHERE date = DATE '2024-01-15'),
  (SELECT count(*) FROM day_cf WHERE NOT server_valid AND k_cohort = 'terrestrial'),
  (SELECT count(*) FROM day_cf WHERE NOT server_valid AND k_cohort = 'starlink'),
  (SELECT count(*) FROM day_cf s WHERE server_valid AND EXISTS (
     SELECT 1 FROM client_index i WHERE i.country_code = s.client_country_code
       AND i.alias = s.client_city)),
  (SELECT count(*) FROM day_cf WHERE server_valid
     AND server_airport_code NOT IN (SELECT airport_code FROM airport_table)),
  (SELECT count(*) FROM checked WHERE source_date = DATE '2024-01-15' AND NOT accepted
     AND data_source = 'Cloudflare AIM'),
  (SELECT count(*) FROM day_picks WHERE data_source = 'Cloudflare AIM')

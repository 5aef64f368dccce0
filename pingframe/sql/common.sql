-- Shared definitions for the reference SQL of the jobs (DuckDB dialect).
-- NaN is tested through its text form: DuckDB folds isnan() to false from
-- Parquet statistics once a column is filtered.
-- Each query file's body is appended to this WITH block; DuckDB evaluates
-- only the definitions a body uses.
WITH
span AS (
  SELECT min(lo) AS lo, max(hi) AS hi FROM (
    SELECT min(date) AS lo, max(date) AS hi FROM ndt_raw
    UNION ALL SELECT min(date), max(date) FROM cf_raw)
),
starlink_cc AS (
  SELECT DISTINCT country_code FROM (
    SELECT n.client.Geo.CountryCode AS country_code
    FROM ndt_raw n, span
    WHERE n.date BETWEEN span.lo AND span.hi AND n.client.Network.ASNumber = 14593
    UNION ALL
    SELECT c.clientCountry
    FROM cf_raw c, span
    WHERE c.measurementTime AT TIME ZONE 'UTC' >= CAST(span.lo AS TIMESTAMP)
      AND c.measurementTime AT TIME ZONE 'UTC' <= CAST(span.hi AS TIMESTAMP)
      AND c.clientASN = 14593)
  WHERE country_code IS NOT NULL
),
countries AS (
  SELECT country_code FROM starlink_cc WHERE length(country_code) <= 2
),
asn_edges AS (
  SELECT unnest(CAST(json_extract(body, '$.data.asns.edges') AS JSON[])) AS j FROM asn_pages
),
asn_flat AS (
  SELECT
    CASE WHEN regexp_full_match(trim(json_extract_string(j, '$.node.asn')), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(json_extract_string(j, '$.node.asn')) AS BIGINT) END AS asn,
    json_extract_string(j, '$.node.asnName') AS asn_name,
    TRY_CAST(json_extract(j, '$.node.rank') AS BIGINT) AS rank,
    json_extract_string(j, '$.node.country.iso') AS country_code,
    json_extract_string(j, '$.node.country.name') AS country_name
  FROM asn_edges
),
asn_table AS (
  SELECT * FROM asn_flat
  WHERE asn IS NOT NULL
    AND coalesce(length(asn_name), 0) <= 512
    AND coalesce(length(country_code), 0) <= 512
    AND coalesce(length(country_name), 0) <= 512
    AND asn IN (SELECT asn FROM asn_flat GROUP BY asn HAVING count(*) = 1)
),
asn_rank AS (
  SELECT asn, country_name, rank,
         CAST(rank() OVER (PARTITION BY country_name ORDER BY rank ASC NULLS LAST) AS INTEGER)
           AS rank_within_country
  FROM asn_table
),
top_terrestrial AS (
  SELECT DISTINCT t.asn FROM asn_table t JOIN asn_rank r ON t.asn = r.asn
  WHERE t.country_code IN (SELECT country_code FROM countries) AND r.rank_within_country <= 5
),
ingest0 AS (
  SELECT asn FROM top_terrestrial
  UNION
  SELECT asn FROM asn_table
  WHERE asn = 14593 AND country_code IN (SELECT country_code FROM countries)
),
ingest_list AS (
  SELECT asn FROM ingest0
  UNION ALL
  SELECT CAST(14593 AS BIGINT) WHERE NOT EXISTS (SELECT 1 FROM ingest0)
),
stage_asns AS (
  SELECT asn FROM ingest_list
),
top_asns AS (
  SELECT 'terrestrial' AS list_kind, asn FROM top_terrestrial
  UNION ALL SELECT 'ingest', asn FROM ingest_list
),
cohort_asns AS (
  SELECT asn, 'terrestrial' AS cohort FROM top_terrestrial
  UNION SELECT CAST(14593 AS BIGINT), 'starlink'
),
regions_keyed AS (
  SELECT
    CASE WHEN instr(admin1_full_code, '.') > 0
         THEN substr(admin1_full_code, 1, instr(admin1_full_code, '.') - 1) END AS cc,
    CASE WHEN instr(admin1_full_code, '.') > 0
         THEN substr(admin1_full_code, instr(admin1_full_code, '.') + 1) END AS a1,
    admin1_ascii AS region
  FROM gazetteer_regions
),
city_region AS (
  SELECT c.*, r.region FROM gazetteer_cities c
  LEFT JOIN regions_keyed r ON c.country_code = r.cc AND c.admin1_code = r.a1
),
city_names AS (
  SELECT geonameid, name, asciiname, region, country_code,
    NULLIF(string_split(alternatenames, ',')[1], '') AS name1,
    NULLIF(string_split(alternatenames, ',')[2], '') AS name2,
    NULLIF(string_split(alternatenames, ',')[3], '') AS name3,
    NULLIF(string_split(alternatenames, ',')[4], '') AS name4
  FROM city_region
),
dedup_cities AS (
  SELECT geonameid, name, asciiname, name1, name2, name3, name4, region, country_code FROM (
    SELECT *, row_number() OVER (
      PARTITION BY name, asciiname, region, country_code
      ORDER BY TRY_CAST(geonameid AS BIGINT) ASC NULLS LAST, geonameid) AS rn
    FROM city_names
    WHERE asciiname IS NOT NULL AND asciiname <> '' AND country_code IS NOT NULL
      AND country_code <> '')
  WHERE rn = 1
),
city_table AS (
  SELECT name, asciiname, name1, name2, name3, name4, region, country_code
  FROM dedup_cities
  WHERE name IS NOT NULL AND length(name) <= 200 AND length(asciiname) <= 200
    AND length(country_code) <= 2
),
client_aliases AS (
  SELECT country_code, asciiname, region,
         unnest([name, asciiname, name1, name2, name3, name4]) AS alias,
         unnest([0, 1, 2, 3, 4, 5]) AS pref
  FROM city_table
),
client_index AS (
  SELECT country_code, alias, asciiname, region FROM (
    SELECT *, row_number() OVER (
      PARTITION BY country_code, alias
      ORDER BY pref, asciiname ASC NULLS LAST, region ASC NULLS LAST) AS rn
    FROM client_aliases WHERE alias IS NOT NULL AND alias <> '')
  WHERE rn = 1
),
server_aliases AS (
  SELECT country_code, asciiname, region,
         unnest([name, name1, name2, name3, name4]) AS alias,
         unnest([0, 2, 3, 4, 5]) AS pref
  FROM city_table
),
server_index AS (
  SELECT country_code, alias, asciiname, region FROM (
    SELECT *, row_number() OVER (
      PARTITION BY country_code, alias
      ORDER BY pref, asciiname ASC NULLS LAST, region ASC NULLS LAST) AS rn
    FROM server_aliases WHERE alias IS NOT NULL AND alias <> '')
  WHERE rn = 1
),
clean_airports AS (
  SELECT iata_code AS airport_code, iso_country AS country_code,
         NULLIF(municipality, '') AS airport_city
  FROM airport_codes WHERE iata_code IS NOT NULL AND iata_code <> ''
),
airport_std AS (
  SELECT a.airport_code, a.country_code,
         CASE WHEN i.alias IS NOT NULL THEN i.asciiname ELSE a.airport_city END AS airport_city
  FROM clean_airports a
  LEFT JOIN client_index i ON a.country_code = i.country_code AND a.airport_city = i.alias
),
airport_table AS (
  SELECT * FROM airport_std
  WHERE country_code IS NOT NULL AND length(country_code) <= 2 AND length(airport_code) <= 3
    AND coalesce(length(airport_city), 0) <= 255
    AND airport_code IN (SELECT airport_code FROM airport_std GROUP BY airport_code
                         HAVING count(*) = 1)
),
ndt_map AS (
  SELECT DISTINCT cohort, client_city, client_country AS client_country_code, server_city,
         server_country AS server_country_code,
         TRY_CAST(month AS INTEGER) AS month, TRY_CAST(year AS INTEGER) AS year
  FROM ndt_server_snapshot
  WHERE client_city IS NOT NULL AND client_country IS NOT NULL AND server_city IS NOT NULL
    AND server_country IS NOT NULL
    AND TRY_CAST(month AS INTEGER) IS NOT NULL AND TRY_CAST(year AS INTEGER) IS NOT NULL
    AND length(client_country) <= 2 AND length(server_country) <= 2
    AND length(client_city) <= 255 AND length(server_city) <= 255
),
cf_map AS (
  SELECT DISTINCT cohort, clientCity AS client_city, clientCountry AS client_country_code,
         serverPoP AS server_airport_code,
         TRY_CAST(month AS INTEGER) AS month, TRY_CAST(year AS INTEGER) AS year
  FROM cf_server_snapshot
  WHERE length(clientCountry) = 2 AND length(serverPoP) = 3 AND clientCity IS NOT NULL
    AND TRY_CAST(month AS INTEGER) IS NOT NULL AND TRY_CAST(year AS INTEGER) IS NOT NULL
),
ndt_last AS (
  SELECT *,
    raw.Download.ServerMeasurements[-1].TCPInfo.RTT AS dl_rtt,
    raw.Download.ServerMeasurements[-1].TCPInfo.RTTVar AS dl_var,
    raw.Upload.ServerMeasurements[-1].TCPInfo.RTT AS ul_rtt,
    raw.Upload.ServerMeasurements[-1].TCPInfo.RTTVar AS ul_var
  FROM ndt_raw
),
ndt_pass AS (
  SELECT * FROM ndt_last
  WHERE client.Geo.CountryCode IS NOT NULL AND client.Geo.CountryCode <> ''
    AND a.MeanThroughputMbps IS NOT NULL AND a.MeanThroughputMbps <> 0
    AND (coalesce(dl_rtt > 0, false) OR coalesce(ul_rtt > 0, false))
),
ndt_flat AS (
  SELECT
    a.UUID AS uuid, a.TestTime AS test_time,
    client.Geo.City AS client_city, client.Geo.Region AS client_region,
    client.Geo.CountryCode AS client_country_code,
    server.Geo.City AS server_city, server.Geo.CountryCode AS server_country_code,
    TRY_CAST(client.Network.ASNumber AS INTEGER) AS asn,
    round(CASE WHEN lower(CAST(a.LossRate AS VARCHAR)) LIKE '%nan' THEN NULL ELSE a.LossRate END, 5) AS packet_loss_rate,
    CASE WHEN dl_rtt IS NOT NULL THEN round(CASE WHEN lower(CAST(a.MeanThroughputMbps AS VARCHAR)) LIKE '%nan' THEN NULL
      ELSE a.MeanThroughputMbps END, 5) END
      AS download_throughput_mbps,
    CAST(round(dl_rtt / 1000.0) AS INTEGER) AS download_latency_ms,
    round(dl_var / 1000.0, 5) AS download_jitter_ms,
    CASE WHEN ul_rtt IS NOT NULL THEN round(CASE WHEN lower(CAST(a.MeanThroughputMbps AS VARCHAR)) LIKE '%nan' THEN NULL
      ELSE a.MeanThroughputMbps END, 5) END
      AS upload_throughput_mbps,
    CAST(round(ul_rtt / 1000.0) AS INTEGER) AS upload_latency_ms,
    round(ul_var / 1000.0, 5) AS upload_jitter_ms,
    date
  FROM ndt_pass
),
cf_med AS (
  SELECT *,
    list_sort(list_filter(download.bps, lambda x: x IS NOT NULL)) AS s_dbps,
    list_sort(list_filter(upload.bps, lambda x: x IS NOT NULL)) AS s_ubps,
    list_sort(list_filter(loadedLatencyMs.download, lambda x: x IS NOT NULL)) AS s_dlat,
    list_sort(list_filter(loadedLatencyMs.upload, lambda x: x IS NOT NULL)) AS s_ulat
  FROM cf_raw
),
cf_medians AS (
  SELECT *,
    CASE WHEN len(s_dbps) > 0 THEN s_dbps[(len(s_dbps) + 1) // 2] END AS m_dbps,
    CASE WHEN len(s_ubps) > 0 THEN s_ubps[(len(s_ubps) + 1) // 2] END AS m_ubps,
    CASE WHEN len(s_dlat) > 0 THEN s_dlat[(len(s_dlat) + 1) // 2] END AS m_dlat,
    CASE WHEN len(s_ulat) > 0 THEN s_ulat[(len(s_ulat) + 1) // 2] END AS m_ulat
  FROM cf_med
),
cf_pass AS (
  SELECT * FROM cf_medians
  WHERE clientCountry IS NOT NULL AND clientCountry <> ''
    AND download.bps IS NOT NULL AND len(download.bps) > 0
    AND upload.bps IS NOT NULL AND len(upload.bps) > 0
    AND coalesce(m_dlat > 0, false) AND coalesce(m_ulat > 0, false)
),
cf_flat AS (
  SELECT
    measurementUUID AS uuid, measurementTime AS test_time,
    clientCity AS client_city, clientRegion AS client_region,
    clientCountry AS client_country_code, serverPoP AS server_airport_code,
    TRY_CAST(clientASN AS INTEGER) AS asn,
    round(CASE WHEN lower(CAST(packetLoss.lossRatio AS VARCHAR)) LIKE '%nan' THEN NULL ELSE packetLoss.lossRatio END, 5)
      AS packet_loss_rate,
    round(CASE WHEN lower(CAST(m_dbps AS VARCHAR)) LIKE '%nan' THEN NULL ELSE m_dbps END / 1e6, 5) AS download_throughput_mbps,
    CAST(round(CASE WHEN lower(CAST(m_dlat AS VARCHAR)) LIKE '%nan' THEN NULL ELSE m_dlat END) AS INTEGER) AS download_latency_ms,
    round(CASE WHEN lower(CAST(loadedJitterMs.download AS VARCHAR)) LIKE '%nan' THEN NULL ELSE loadedJitterMs.download END, 5)
      AS download_jitter_ms,
    round(CASE WHEN lower(CAST(m_ubps AS VARCHAR)) LIKE '%nan' THEN NULL ELSE m_ubps END / 1e6, 5) AS upload_throughput_mbps,
    CAST(round(CASE WHEN lower(CAST(m_ulat AS VARCHAR)) LIKE '%nan' THEN NULL ELSE m_ulat END) AS INTEGER) AS upload_latency_ms,
    round(CASE WHEN lower(CAST(loadedJitterMs.upload AS VARCHAR)) LIKE '%nan' THEN NULL ELSE loadedJitterMs.upload END, 5)
      AS upload_jitter_ms,
    date
  FROM cf_pass
),
ndt_ok AS (
  SELECT uuid, test_time, NULLIF(client_city, '') AS client_city,
    NULLIF(client_region, '') AS client_region,
    NULLIF(client_country_code, '') AS client_country_code,
    NULLIF(server_city, '') AS server_city, NULLIF(server_country_code, '') AS server_country_code,
    asn,
    CAST(packet_loss_rate AS DECIMAL(10,5)) AS packet_loss_rate,
    CAST(download_throughput_mbps AS DECIMAL(10,5)) AS download_throughput_mbps,
    download_latency_ms,
    CAST(download_jitter_ms AS DECIMAL(10,5)) AS download_jitter_ms,
    CAST(upload_throughput_mbps AS DECIMAL(10,5)) AS upload_throughput_mbps,
    upload_latency_ms,
    CAST(upload_jitter_ms AS DECIMAL(10,5)) AS upload_jitter_ms,
    date
  FROM (SELECT * REPLACE (NULLIF(uuid, '') AS uuid) FROM ndt_flat)
  WHERE asn IN (SELECT asn FROM stage_asns)
    AND uuid IS NOT NULL AND test_time IS NOT NULL AND NULLIF(client_country_code, '') IS NOT NULL
    AND NULLIF(server_country_code, '') IS NOT NULL AND packet_loss_rate IS NOT NULL
    AND length(uuid) <= 255 AND coalesce(length(client_city), 0) <= 255
    AND coalesce(length(client_region), 0) <= 255 AND coalesce(length(server_city), 0) <= 255
    AND length(client_country_code) <= 2 AND length(server_country_code) <= 2
    AND coalesce(abs(packet_loss_rate) < 100000, true)
    AND coalesce(abs(download_throughput_mbps) < 100000, true)
    AND coalesce(abs(download_jitter_ms) < 100000, true)
    AND coalesce(abs(upload_throughput_mbps) < 100000, true)
    AND coalesce(abs(upload_jitter_ms) < 100000, true)
),
ndt_stage AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY uuid, date
      ORDER BY test_time NULLS FIRST, client_city NULLS FIRST, client_region NULLS FIRST,
        client_country_code NULLS FIRST, server_city NULLS FIRST,
        server_country_code NULLS FIRST, asn NULLS FIRST, packet_loss_rate NULLS FIRST,
        download_throughput_mbps NULLS FIRST, download_latency_ms NULLS FIRST,
        download_jitter_ms NULLS FIRST, upload_throughput_mbps NULLS FIRST,
        upload_latency_ms NULLS FIRST, upload_jitter_ms NULLS FIRST) AS rn
    FROM ndt_ok)
  WHERE rn = 1
),
cf_ok AS (
  SELECT uuid, test_time, NULLIF(client_city, '') AS client_city,
    NULLIF(client_region, '') AS client_region,
    NULLIF(client_country_code, '') AS client_country_code,
    NULLIF(server_airport_code, '') AS server_airport_code,
    asn,
    CAST(packet_loss_rate AS DECIMAL(10,5)) AS packet_loss_rate,
    CAST(download_throughput_mbps AS DECIMAL(10,5)) AS download_throughput_mbps,
    download_latency_ms,
    CAST(download_jitter_ms AS DECIMAL(10,5)) AS download_jitter_ms,
    CAST(upload_throughput_mbps AS DECIMAL(10,5)) AS upload_throughput_mbps,
    upload_latency_ms,
    CAST(upload_jitter_ms AS DECIMAL(10,5)) AS upload_jitter_ms,
    date
  FROM (SELECT * REPLACE (NULLIF(uuid, '') AS uuid) FROM cf_flat)
  WHERE asn IN (SELECT asn FROM stage_asns)
    AND uuid IS NOT NULL AND test_time IS NOT NULL AND NULLIF(client_country_code, '') IS NOT NULL
    AND NULLIF(server_airport_code, '') IS NOT NULL
    AND length(uuid) <= 255 AND coalesce(length(client_city), 0) <= 255
    AND coalesce(length(client_region), 0) <= 255
    AND length(client_country_code) <= 2 AND length(server_airport_code) <= 3
    AND coalesce(abs(packet_loss_rate) < 100000, true)
    AND coalesce(abs(download_throughput_mbps) < 100000, true)
    AND coalesce(abs(download_jitter_ms) < 100000, true)
    AND coalesce(abs(upload_throughput_mbps) < 100000, true)
    AND coalesce(abs(upload_jitter_ms) < 100000, true)
),
cf_stage AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY uuid, date
      ORDER BY test_time NULLS FIRST, client_city NULLS FIRST, client_region NULLS FIRST,
        client_country_code NULLS FIRST, server_airport_code NULLS FIRST, asn NULLS FIRST,
        packet_loss_rate NULLS FIRST, download_throughput_mbps NULLS FIRST,
        download_latency_ms NULLS FIRST, download_jitter_ms NULLS FIRST,
        upload_throughput_mbps NULLS FIRST, upload_latency_ms NULLS FIRST,
        upload_jitter_ms NULLS FIRST) AS rn
    FROM cf_ok)
  WHERE rn = 1
),
ndt_keyed AS (
  SELECT *, CASE WHEN asn = 14593 THEN 'starlink' ELSE 'terrestrial' END AS k_cohort,
    CAST(date_part('year', test_time AT TIME ZONE 'UTC') AS INTEGER) AS k_year,
    CAST(date_part('month', test_time AT TIME ZONE 'UTC') AS INTEGER) AS k_month
  FROM ndt_stage
),
ndt_marked AS (
  SELECT s.*,
    CASE
      WHEN EXISTS (SELECT 1 FROM ndt_map m WHERE m.cohort = s.k_cohort AND m.year = s.k_year
                   AND m.month = s.k_month AND m.client_city = s.client_city
                   AND m.client_country_code = s.client_country_code)
      THEN EXISTS (SELECT 1 FROM ndt_map m WHERE m.cohort = s.k_cohort AND m.year = s.k_year
                   AND m.month = s.k_month AND m.client_city = s.client_city
                   AND m.client_country_code = s.client_country_code
                   AND m.server_city = s.server_city
                   AND m.server_country_code = s.server_country_code)
      WHEN EXISTS (SELECT 1 FROM ndt_map m WHERE m.cohort = s.k_cohort AND m.year = s.k_year
                   AND m.month = s.k_month AND m.client_country_code = s.client_country_code)
      THEN EXISTS (SELECT 1 FROM ndt_map m WHERE m.cohort = s.k_cohort AND m.year = s.k_year
                   AND m.month = s.k_month AND m.client_country_code = s.client_country_code
                   AND m.server_city = s.server_city
                   AND m.server_country_code = s.server_country_code)
      ELSE true END AS server_valid
  FROM ndt_keyed s
),
cf_keyed AS (
  SELECT *, CASE WHEN asn = 14593 THEN 'starlink' ELSE 'terrestrial' END AS k_cohort,
    CAST(date_part('year', test_time AT TIME ZONE 'UTC') AS INTEGER) AS k_year,
    CAST(date_part('month', test_time AT TIME ZONE 'UTC') AS INTEGER) AS k_month
  FROM cf_stage
),
cf_marked AS (
  SELECT s.*,
    CASE
      WHEN EXISTS (SELECT 1 FROM cf_map m WHERE m.cohort = s.k_cohort AND m.year = s.k_year
                   AND m.month = s.k_month AND m.client_city = s.client_city
                   AND m.client_country_code = s.client_country_code)
      THEN EXISTS (SELECT 1 FROM cf_map m WHERE m.cohort = s.k_cohort AND m.year = s.k_year
                   AND m.month = s.k_month AND m.client_city = s.client_city
                   AND m.client_country_code = s.client_country_code
                   AND m.server_airport_code = s.server_airport_code)
      WHEN EXISTS (SELECT 1 FROM cf_map m WHERE m.cohort = s.k_cohort AND m.year = s.k_year
                   AND m.month = s.k_month AND m.client_country_code = s.client_country_code)
      THEN EXISTS (SELECT 1 FROM cf_map m WHERE m.cohort = s.k_cohort AND m.year = s.k_year
                   AND m.month = s.k_month AND m.client_country_code = s.client_country_code
                   AND m.server_airport_code = s.server_airport_code)
      ELSE true END AS server_valid
  FROM cf_keyed s
),
ndt_final AS (
  SELECT s.uuid, s.test_time,
    CASE WHEN c.alias IS NOT NULL THEN c.asciiname ELSE s.client_city END AS client_city,
    CASE WHEN c.alias IS NOT NULL THEN c.region ELSE s.client_region END AS client_region,
    s.client_country_code,
    CASE WHEN v.alias IS NOT NULL THEN v.asciiname ELSE s.server_city END AS server_city,
    s.server_country_code, s.asn, s.packet_loss_rate, s.download_throughput_mbps,
    s.download_latency_ms, s.download_jitter_ms, s.upload_throughput_mbps,
    s.upload_latency_ms, s.upload_jitter_ms, s.date
  FROM ndt_marked s
  LEFT JOIN client_index c ON s.client_country_code = c.country_code AND s.client_city = c.alias
  LEFT JOIN server_index v ON s.server_country_code = v.country_code AND s.server_city = v.alias
  WHERE s.server_valid
),
cf_final AS (
  SELECT s.uuid, s.test_time,
    CASE WHEN c.alias IS NOT NULL THEN c.asciiname ELSE s.client_city END AS client_city,
    CASE WHEN c.alias IS NOT NULL THEN c.region ELSE s.client_region END AS client_region,
    s.client_country_code,
    ap.airport_city AS server_city, ap.country_code AS server_country_code,
    s.asn, s.packet_loss_rate, s.download_throughput_mbps,
    s.download_latency_ms, s.download_jitter_ms, s.upload_throughput_mbps,
    s.upload_latency_ms, s.upload_jitter_ms, s.date
  FROM cf_marked s
  LEFT JOIN client_index c ON s.client_country_code = c.country_code AND s.client_city = c.alias
  JOIN airport_table ap ON s.server_airport_code = ap.airport_code
  WHERE s.server_valid
),
unified AS (
  SELECT uuid, test_time, client_city, client_region, client_country_code, server_city,
    server_country_code, asn, 'NDT7' AS data_source, packet_loss_rate,
    download_throughput_mbps, download_latency_ms, download_jitter_ms,
    upload_throughput_mbps, upload_latency_ms, upload_jitter_ms, date AS source_date
  FROM ndt_final
  UNION ALL
  SELECT uuid, test_time, client_city, client_region, client_country_code, server_city,
    server_country_code, asn, 'Cloudflare AIM', packet_loss_rate,
    download_throughput_mbps, download_latency_ms, download_jitter_ms,
    upload_throughput_mbps, upload_latency_ms, upload_jitter_ms, date
  FROM cf_final
),
checked AS (
  SELECT *, len(reasons) = 0 AS accepted FROM (
    SELECT *, list_sort(list_distinct(list_filter([
      CASE WHEN uuid IS NULL THEN 'null:uuid' END,
      CASE WHEN test_time IS NULL THEN 'null:test_time' END,
      CASE WHEN client_country_code IS NULL THEN 'null:client_country_code' END,
      CASE WHEN server_country_code IS NULL THEN 'null:server_country_code' END,
      CASE WHEN asn IS NULL THEN 'null:asn' END,
      CASE WHEN data_source IS NULL THEN 'null:data_source' END,
      CASE WHEN packet_loss_rate IS NULL THEN 'null:packet_loss_rate' END,
      CASE WHEN length(uuid) > 255 THEN 'too_long:uuid' END,
      CASE WHEN length(client_city) > 255 THEN 'too_long:client_city' END,
      CASE WHEN length(client_region) > 255 THEN 'too_long:client_region' END,
      CASE WHEN length(server_city) > 255 THEN 'too_long:server_city' END,
      CASE WHEN length(data_source) > 255 THEN 'too_long:data_source' END,
      CASE WHEN length(client_country_code) > 2 THEN 'too_long:client_country_code' END,
      CASE WHEN length(server_country_code) > 2 THEN 'too_long:server_country_code' END,
      CASE WHEN abs(packet_loss_rate) >= 100000 THEN 'out_of_range:packet_loss_rate' END,
      CASE WHEN abs(download_throughput_mbps) >= 100000
           THEN 'out_of_range:download_throughput_mbps' END,
      CASE WHEN abs(download_jitter_ms) >= 100000 THEN 'out_of_range:download_jitter_ms' END,
      CASE WHEN abs(upload_throughput_mbps) >= 100000
           THEN 'out_of_range:upload_throughput_mbps' END,
      CASE WHEN abs(upload_jitter_ms) >= 100000 THEN 'out_of_range:upload_jitter_ms' END
    ], lambda x: x IS NOT NULL))) AS reasons
    FROM unified)
),
pending AS (
  SELECT CAST(d AS DATE) AS pending_date
  FROM (SELECT unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                       INTERVAL 1 DAY)) AS d FROM span)
  WHERE CAST(d AS DATE) NOT IN (SELECT processed_date FROM ingest_ledger)
),
picked AS (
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
    WHERE accepted AND source_date IN (SELECT pending_date FROM pending)
      AND NOT EXISTS (SELECT 1 FROM telemetry_store t WHERE t.uuid = checked.uuid))
  WHERE rn = 1
),
backfill_facts AS (
  SELECT uuid, test_time, client_city, client_region, client_country_code, server_city,
    server_country_code, asn, data_source, packet_loss_rate, download_throughput_mbps,
    download_latency_ms, download_jitter_ms, upload_throughput_mbps, upload_latency_ms,
    upload_jitter_ms
  FROM telemetry_store
  UNION ALL SELECT * FROM picked
),
facts_keyed AS (
  SELECT *, CASE WHEN asn = 14593 THEN 'starlink' ELSE 'terrestrial' END AS cohort,
    CAST(date_part('year', test_time AT TIME ZONE 'UTC') AS INTEGER) AS year,
    CAST(date_part('month', test_time AT TIME ZONE 'UTC') AS INTEGER) AS month
  FROM backfill_facts
),
ndt_samples AS (
  SELECT c.cohort, CAST(year(n.date) AS INTEGER) AS year, CAST(month(n.date) AS INTEGER) AS month,
    n.client.Geo.City AS client_city, n.client.Geo.CountryCode AS client_country_code,
    n.server.Geo.City AS server_city, n.server.Geo.CountryCode AS server_country_code,
    n.dl_rtt AS download_rtt_us, n.ul_rtt AS upload_rtt_us
  FROM ndt_last n JOIN cohort_asns c ON n.client.Network.ASNumber = c.asn
  WHERE n.date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
    AND n.client.Geo.City IS NOT NULL AND n.client.Geo.City <> ''
    AND n.client.Geo.CountryCode IS NOT NULL AND n.client.Geo.CountryCode <> ''
    AND n.a.MeanThroughputMbps IS NOT NULL AND n.a.MeanThroughputMbps <> 0
),
cf_samples AS (
  SELECT c.cohort,
    CAST(date_part('year', r.measurementTime AT TIME ZONE 'UTC') AS INTEGER) AS year,
    CAST(date_part('month', r.measurementTime AT TIME ZONE 'UTC') AS INTEGER) AS month,
    r.clientCity AS client_city, r.clientCountry AS client_country_code,
    r.serverPoP AS server_airport_code,
    r.m_dlat AS download_latency_ms, r.m_ulat AS upload_latency_ms
  FROM cf_medians r JOIN cohort_asns c ON r.clientASN = c.asn
  WHERE r.measurementTime AT TIME ZONE 'UTC' >= TIMESTAMP '2024-01-01 00:00:00'
    AND r.measurementTime AT TIME ZONE 'UTC' <= TIMESTAMP '2024-03-31 00:00:00'
    AND (CAST(r.measurementTime AT TIME ZONE 'UTC' AS DATE)
           < last_day(CAST(r.measurementTime AT TIME ZONE 'UTC' AS DATE))
         OR r.measurementTime AT TIME ZONE 'UTC'
           = CAST(last_day(CAST(r.measurementTime AT TIME ZONE 'UTC' AS DATE)) AS TIMESTAMP))
    AND r.clientCity IS NOT NULL AND r.clientCity <> ''
    AND r.clientCountry IS NOT NULL AND r.clientCountry <> ''
    AND r.serverPoP IS NOT NULL AND r.serverPoP <> ''
),
ndt_thresholds AS (
  SELECT cohort, year, month, client_city, client_country_code,
    quantile_cont(download_rtt_us, 0.01) AS download_threshold_us,
    quantile_cont(upload_rtt_us, 0.01) AS upload_threshold_us
  FROM ndt_samples
  WHERE download_rtt_us IS NOT NULL OR upload_rtt_us IS NOT NULL
  GROUP BY ALL
),
cf_thresholds AS (
  SELECT cohort, year, month, client_city, client_country_code,
    quantile_cont(download_latency_ms, 0.01) AS download_threshold_ms,
    quantile_cont(upload_latency_ms, 0.01) AS upload_threshold_ms
  FROM cf_samples GROUP BY ALL
),
ndt_best AS (
  SELECT DISTINCT s.cohort, s.year, s.month, s.client_city, s.client_country_code,
    s.server_city, s.server_country_code
  FROM ndt_samples s JOIN ndt_thresholds t USING (cohort, year, month, client_city,
                                                  client_country_code)
  WHERE s.server_city IS NOT NULL AND s.server_country_code IS NOT NULL
    AND ((s.download_rtt_us > 0 AND s.download_rtt_us <= t.download_threshold_us)
      OR (s.upload_rtt_us > 0 AND s.upload_rtt_us <= t.upload_threshold_us))
),
cf_best AS (
  SELECT DISTINCT s.cohort, s.year, s.month, s.client_city, s.client_country_code,
    s.server_airport_code
  FROM cf_samples s JOIN cf_thresholds t USING (cohort, year, month, client_city,
                                                client_country_code)
  WHERE s.server_airport_code IS NOT NULL
    AND ((s.download_latency_ms > 0 AND s.download_latency_ms <= t.download_threshold_ms)
      OR (s.upload_latency_ms > 0 AND s.upload_latency_ms <= t.upload_threshold_ms))
)

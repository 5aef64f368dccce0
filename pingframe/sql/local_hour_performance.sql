, zones AS (
  SELECT d.country_code, d.asciiname, d.region, arg_min(g.timezone, TRY_CAST(d.geonameid AS BIGINT)) AS zone
  FROM dedup_cities d JOIN gazetteer_cities g USING (geonameid) GROUP BY ALL
),
clocked AS (
  SELECT f.*, CASE WHEN z.zone IN (SELECT name FROM pg_timezone_names())
    THEN CAST(date_part('hour', f.test_time AT TIME ZONE z.zone) AS INTEGER) END AS local_hour
  FROM facts_keyed f
  LEFT JOIN zones z ON z.country_code = f.client_country_code AND z.asciiname = f.client_city
    AND z.region IS NOT DISTINCT FROM f.client_region
)
SELECT data_source, cohort, client_country_code, local_hour, count(*) AS tests,
  quantile_cont(CAST(download_throughput_mbps AS DOUBLE), 0.5) AS median_download_mbps,
  quantile_cont(CAST(upload_throughput_mbps AS DOUBLE), 0.5) AS median_upload_mbps,
  quantile_cont(CAST(download_latency_ms AS DOUBLE), 0.5) AS median_download_latency_ms,
  quantile_cont(CAST(upload_latency_ms AS DOUBLE), 0.5) AS median_upload_latency_ms
FROM clocked GROUP BY ALL

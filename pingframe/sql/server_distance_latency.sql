, points AS (
  SELECT d.country_code, d.asciiname, d.region, TRY_CAST(d.geonameid AS BIGINT) AS id,
    TRY_CAST(g.latitude AS DOUBLE) AS lat, TRY_CAST(g.longitude AS DOUBLE) AS lon
  FROM dedup_cities d JOIN gazetteer_cities g USING (geonameid)
),
client_points AS (
  SELECT country_code, asciiname, region, arg_min(struct_pack(lat, lon), id) AS at FROM points GROUP BY ALL
),
server_points AS (
  SELECT country_code, asciiname, arg_min(struct_pack(lat, lon), id) AS at FROM points GROUP BY ALL
),
placed AS (
  SELECT f.*, CASE WHEN c.at.lat BETWEEN -90 AND 90 AND c.at.lon BETWEEN -180 AND 180
                    AND s.at.lat BETWEEN -90 AND 90 AND s.at.lon BETWEEN -180 AND 180
    THEN 2 * 6371 * asin(sqrt(least(1, sin(radians(s.at.lat - c.at.lat) / 2) ** 2
      + cos(radians(c.at.lat)) * cos(radians(s.at.lat)) * sin(radians(s.at.lon - c.at.lon) / 2) ** 2))) END AS km
  FROM facts_keyed f
  LEFT JOIN client_points c ON c.country_code = f.client_country_code AND c.asciiname = f.client_city
    AND c.region IS NOT DISTINCT FROM f.client_region
  LEFT JOIN server_points s ON s.country_code = f.server_country_code AND s.asciiname = f.server_city
)
SELECT data_source, cohort, client_country_code, count(*) AS tests,
  count(*) FILTER (server_country_code <> client_country_code) AS abroad_tests, count(km) AS located_tests,
  avg(km) AS mean_distance_km, quantile_cont(km, 0.5) AS median_distance_km,
  quantile_cont(CAST(download_latency_ms AS DOUBLE), 0.5) FILTER (km IS NOT NULL) AS median_download_latency_ms
FROM placed GROUP BY ALL

, tests AS (
  SELECT *, epoch_us(test_time) AS at FROM facts_keyed
  WHERE client_city IS NOT NULL AND download_throughput_mbps IS NOT NULL AND download_latency_ms IS NOT NULL
),
pairs AS (
  SELECT s.uuid, s.download_latency_ms - t.download_latency_ms AS ms,
    CAST(s.download_throughput_mbps - t.download_throughput_mbps AS DOUBLE) AS mbps
  FROM tests s JOIN tests t ON t.data_source = s.data_source AND t.client_country_code = s.client_country_code
    AND t.client_city = s.client_city AND t.client_region IS NOT DISTINCT FROM s.client_region
  WHERE s.asn = 14593 AND t.asn <> 14593 AND abs(s.at - t.at) <= 3600000000
  QUALIFY row_number() OVER (PARTITION BY s.uuid ORDER BY abs(s.at - t.at), t.at, t.uuid) = 1
)
SELECT data_source, client_country_code, count(*) AS satellite_tests, count(p.uuid) AS pairs,
  quantile_cont(CAST(ms AS DOUBLE), 0.5) AS median_latency_difference_ms, quantile_cont(mbps, 0.5) AS median_download_difference_mbps,
  count(*) FILTER (ms < 0) / nullif(count(p.uuid), 0) AS lower_latency_share
FROM tests s LEFT JOIN pairs p USING (uuid) WHERE asn = 14593 GROUP BY ALL

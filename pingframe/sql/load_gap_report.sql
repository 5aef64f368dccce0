, days AS (
  SELECT CAST(d AS DATE) AS day, data_source
  FROM (SELECT unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS d FROM span),
    (VALUES ('NDT7'), ('Cloudflare AIM')) s(data_source)
),
landed AS (
  SELECT date, 'NDT7' AS data_source FROM ndt_raw UNION ALL SELECT date, 'Cloudflare AIM' FROM cf_raw
),
loadable AS (SELECT DISTINCT source_date, data_source, uuid FROM checked WHERE accepted)
SELECT day, data_source, day IN (SELECT processed_date FROM ingest_ledger) AS in_ledger,
  (SELECT count(*) FROM landed l WHERE l.date = d.day AND l.data_source = d.data_source) AS landed_rows,
  (SELECT count(*) FROM loadable l WHERE l.source_date = d.day AND l.data_source = d.data_source) AS loadable_tests,
  (SELECT count(*) FROM loadable l WHERE l.source_date = d.day AND l.data_source = d.data_source
     AND l.uuid NOT IN (SELECT uuid FROM telemetry_store)) AS missing_tests
FROM days d

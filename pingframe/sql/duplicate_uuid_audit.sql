, copies AS (
  SELECT 'NDT7' AS data_source, a.UUID AS uuid, date, CAST(ndt_raw AS VARCHAR) AS whole
  FROM ndt_raw WHERE a.UUID IS NOT NULL
  UNION ALL
  SELECT 'Cloudflare AIM', measurementUUID, date, CAST(cf_raw AS VARCHAR)
  FROM cf_raw WHERE measurementUUID IS NOT NULL
),
repeated AS (
  SELECT data_source, uuid, count(*) AS copies, count(DISTINCT date) AS landing_days,
    count(DISTINCT whole) > 1 AS differing
  FROM copies GROUP BY data_source, uuid HAVING count(*) > 1
)
SELECT r.data_source, r.uuid, r.copies, r.landing_days, r.differing,
  EXISTS (SELECT 1 FROM copies c WHERE c.uuid = r.uuid AND c.data_source <> r.data_source)
    AS in_other_feed
FROM repeated r

SELECT feed, date, uuid, asn,
  CASE WHEN asn = 14593 THEN 'starlink' ELSE 'terrestrial' END AS cohort
FROM (
  SELECT 'NDT7' AS feed, date, a.UUID AS uuid, client.Network.ASNumber AS asn FROM ndt_raw
  UNION ALL
  SELECT 'Cloudflare AIM', date, measurementUUID, clientASN FROM cf_raw)
WHERE asn IN (SELECT asn FROM ingest_list)

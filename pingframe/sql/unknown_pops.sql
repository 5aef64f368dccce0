SELECT serverPoP AS server_airport_code, count(*) AS tests, min(measurementTime) AS first_seen,
  max(measurementTime) AS last_seen
FROM cf_raw
WHERE serverPoP IS NOT NULL AND serverPoP <> ''
  AND serverPoP NOT IN (SELECT airport_code FROM airport_table)
GROUP BY serverPoP

SELECT data_source, date, count(*) AS row_count,
  count(*) FILTER (WHERE date - CAST(t AT TIME ZONE 'UTC' AS DATE) > 0) AS late_rows,
  CAST(max(date - CAST(t AT TIME ZONE 'UTC' AS DATE))
       FILTER (WHERE date - CAST(t AT TIME ZONE 'UTC' AS DATE) > 0) AS INTEGER) AS max_delay_days
FROM (SELECT 'NDT7' AS data_source, date, a.TestTime AS t FROM ndt_raw
      UNION ALL SELECT 'Cloudflare AIM', date, measurementTime FROM cf_raw)
GROUP BY data_source, date

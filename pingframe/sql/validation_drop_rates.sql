SELECT data_source, client_country_code, year, month, cohort, count(*) AS staged,
  count(*) FILTER (WHERE NOT server_valid) AS removed,
  count(*) FILTER (WHERE NOT server_valid) / count(*) AS removed_share
FROM (SELECT 'NDT7' AS data_source, client_country_code, k_year AS year, k_month AS month,
             k_cohort AS cohort, server_valid FROM ndt_marked
      UNION ALL
      SELECT 'Cloudflare AIM', client_country_code, k_year, k_month, k_cohort, server_valid
      FROM cf_marked)
GROUP BY ALL

SELECT 'NDT7' AS feed, cohort, year, month, client_city, client_country_code, server_city,
  server_country_code, CAST(NULL AS VARCHAR) AS server_airport_code
FROM (SELECT cohort, year, month, client_city, client_country_code, server_city,
        server_country_code FROM ndt_map WHERE NOT (year = 2024 AND month BETWEEN 1 AND 3)
      UNION ALL
      SELECT cohort, year, month, client_city, client_country_code, server_city,
        server_country_code FROM ndt_best)
UNION ALL
SELECT 'Cloudflare AIM', cohort, year, month, client_city, client_country_code, NULL, NULL,
  server_airport_code
FROM (SELECT cohort, year, month, client_city, client_country_code, server_airport_code
      FROM cf_map WHERE NOT (year = 2024 AND month BETWEEN 1 AND 3)
      UNION ALL
      SELECT cohort, year, month, client_city, client_country_code, server_airport_code
      FROM cf_best)

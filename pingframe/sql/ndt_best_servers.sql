SELECT cohort, year, month, client_city, client_country_code, server_city, server_country_code
FROM ndt_best

SELECT cohort, client_city, client_country_code, server_city, server_country_code, month, year
FROM ndt_map

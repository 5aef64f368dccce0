SELECT cohort, year, month, client_city, client_country_code, server_airport_code FROM cf_best

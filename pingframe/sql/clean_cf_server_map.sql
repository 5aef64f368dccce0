SELECT cohort, client_city, client_country_code, server_airport_code, month, year FROM cf_map

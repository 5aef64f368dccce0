SELECT airport_code, country_code, airport_city FROM airport_table
